"""Secret scanning: fixed patterns, and strings that a primed compressor can't foresee.

Every long string near a sensitive word is measured by the bytes it adds when
zstandard compresses it after its surroundings, primed with the words that the
corpus itself uses in prose and in names.  Both sides are split into words first,
as ``getUserKey`` holds three.  Names and prose then add little; keys and tokens
fall into pieces that no dictionary holds and add their full length or more.
Strings that only blanks and marks separate, such as the lines of a private key,
are near a word together.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.selection import order_statistics
from lapsekit.session import written_copy

KINDS = ("assign", "access", "hex", "novel")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

_SENSITIVE = ("password", "passwd", "secret", "token", "key", "apikey", "credential", "bearer", "signature")
_lower, _capital, _upper = ("|".join(map(form, _SENSITIVE)) for form in (str.lower, str.capitalize, str.upper))
# Whole words only, also within names: "accessToken" and "API_KEY", but not "keyboard" or "secretary".
SENSITIVE = re.compile(f"(?<![A-Za-z])(?:{_lower})s?(?![a-z])|(?:{_capital})s?(?![a-z])|(?<![A-Z])(?:{_upper})S?(?![A-Za-z])", re.A)
NEARBY = 100
SHORTEST = 16
_LONG = r"[A-Za-z0-9+/_=-]{%d,}"
# The short last line of a key block, and its checksum; line ends may be escaped.
LAST_LINE = re.compile(r"(?:\\[rn]|[^\w+/=-])+([A-Za-z0-9+/=]{1,15}(?:(?:\\[rn]|[^\w+/=-])+=[A-Za-z0-9+/]{4})?)(?=(?:\\[rn]|[^\w+/=-])+-----END)")
SURROUNDINGS = 200
NOVEL_BYTES = 0.75
PIECES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+", re.A)
KNOWN_WORD = r"[A-Z]?[a-z]{2,14}(?![a-z])|[A-Z]{3,15}(?![A-Za-z])"
KNOWN_WORDS = 20_000
# Words that often stand where a secret could.
IDENTIFIERS = """
access_token refresh_token client_secret client_id api_key apikey private_key public_key secret_key session_token
authorization authentication credentials certificate signature password username email address configuration
environment variable application development production database connection string postgresql localhost
example placeholder changeme your_api_key_here your-secret-key insert_token_here undefined null true false none
function return import export default const public private static class interface implements extends
getPassword setPassword getToken setToken validateToken generateKey createSecret process.env os.environ config.get
The following information should be stored in a secure location and never shared with other people or services.
""".encode()


def known_words(docs: DataFrame, text_col: str = "text", words: int = KNOWN_WORDS) -> bytes:
    """The (at most ``words``) most frequent words of all texts and of the names in them, as the compressor's dictionary."""
    found = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(KNOWN_WORD), 0)).alias("word")).groupBy(F.lower("word").alias("word")).count()
    counts = written_copy(found.where("count > 1"), "words")
    last = counts.count() - words - 1
    rarest = order_statistics(counts.select(F.lit("").alias("name"), F.col("count").alias("v")), {"": [last]}).get(("", last), 0) if last >= 0 else 0
    top = sorted(counts.where(F.col("count") > rarest).collect(), key=lambda r: (-r["count"], r["word"]))
    return " ".join([IDENTIFIERS.decode(), *(r["word"] for r in reversed(top))]).encode()  # the compressor reaches the last ones most cheaply


def _split(text: str) -> bytes:
    return " ".join(PIECES.findall(text)).lower().encode()


@lru_cache(maxsize=2)
def _compressor(words: bytes):
    import zstandard

    settings = zstandard.ZstdCompressionParameters.from_level(3, strategy=zstandard.STRATEGY_BTOPT, min_match=3, window_log=19, hash_log=17, chain_log=18)
    known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


def added_bytes(string: str, around: str, words: bytes = IDENTIFIERS) -> float:
    """Bytes that the string's pieces add to its compressed surroundings, per character of its own."""
    before, own = _split(around) + b" ", _split(string)
    compress = _compressor(words).compress
    return (len(compress(before + own)) - len(compress(before))) / len(string)


def novel_strings(text: str, words: bytes = IDENTIFIERS, shortest: int = SHORTEST, nearby: int = NEARBY) -> Iterator[tuple[int, int]]:
    """(start, end) of the strings of ``shortest`` or more characters that nothing foresees, within ``nearby`` characters of a sensitive word."""
    sensitive = [m.span() for m in SENSITIVE.finditer(text)]
    if not sensitive:
        return
    long = _LONG % shortest
    for run in re.finditer(rf"{long}(?:[^\w+/=-]+{long})*", text):
        first, last = run.span()
        before = bisect_right(sensitive, last + nearby, key=lambda word: word[0])
        if not before or sensitive[before - 1][1] < first - nearby:
            continue
        around = text[max(0, first - SURROUNDINGS):first] + text[last:last + SURROUNDINGS]
        end = None
        for m in re.compile(long).finditer(text, first, last):
            if added_bytes(m[0], around, words) >= NOVEL_BYTES:
                end = m.end()
                yield m.span()
        if end == last and (rest := LAST_LINE.match(text, last)):
            yield rest.span(1)


def scan(text: str | None, words: bytes = IDENTIFIERS, shortest: int = SHORTEST, nearby: int = NEARBY) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start, then in the order of ``KINDS``."""
    if not text:
        return []
    low = text.lower()
    found = []
    if any(w in low for w in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("novel", *span) for span in novel_strings(text, words, shortest, nearby)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST, nearby: int = NEARBY) -> DataFrame:
    """``id_col`` and ``secrets``: kind, start and end of each secret of the whole text.

    Beside the fixed patterns, strings of ``shortest`` or more characters within
    ``nearby`` characters of a sensitive word are measured against the words of all texts.

    Positions count code points, ends are exclusive, and spans of different
    patterns may overlap.  Null and empty texts have none.  Repeated rows are
    scanned each; other columns are ignored.
    """

    words = known_words(docs, text_col)

    @F.pandas_udf(SPANS)
    def scanned(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in scan(t, words, shortest, nearby)] for t in batch])

    return docs.select(id_col, scanned(text_col).alias("secrets"))


def redacted(text: Column, words: bytes = IDENTIFIERS, mask: str = "[REDACTED]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mask``; null stays null.

    ``words`` are those of :func:`known_words`.
    """

    def masked(value: str) -> str:
        out, at = [], 0
        for _, start, end in scan(value, words):
            if start >= at:
                out += [value[at:start], mask]
            at = max(at, end)
        return "".join([*out, value[at:]])

    @F.pandas_udf("string")
    def mask_all(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) if t else t for t in texts], dtype=object)

    return mask_all(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
