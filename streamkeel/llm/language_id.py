"""The language of whole texts, told by which language's sample text compresses them best.

Each language is known by a sample of its labelled texts.  A text is compressed
once per language, with that sample as zstandard's dictionary; the words and
endings that it shares with the sample cost few bytes, so the smallest result
names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeel.llm.sampling import hash_fraction

UNKNOWN = "und"
PIECE_CHARS = 200


def _letters(text: Column) -> Column:
    """Lower-case words parted by one space: capitals, digits and punctuation say little about a language."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}]+", " "))


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 1 << 16) -> dict[str, bytes]:
    """Up to ``size`` bytes of distinct text per language, the language with most text first.

    The texts of every language are cut into pieces, of which a share is taken
    by hash; so the sample is spread over all texts, and copies count once.
    Rows without a language or text are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    totals = rows.groupBy("lang").agg(F.sum(F.length("text").cast("double")).alias("chars")).collect()
    totals = sorted(((r["lang"], r["chars"]) for r in totals), key=lambda found: (-found[1], found[0]))
    if not totals:
        return {}
    # twice what is needed, as copies and short last pieces fall away
    shares = F.create_map(*(F.lit(x) for lang, chars in totals for x in (lang, 2.0 * size / chars)))
    pieces = rows.select("lang", F.explode(F.regexp_extract_all(_letters(F.col("text")), F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))).alias("piece"))
    taken = pieces.withColumn("order", hash_fraction("piece")).where(F.col("order") <= shares[F.col("lang")]).distinct().collect()
    taken.sort(key=lambda r: (r["order"], r["piece"]))
    return {lang: " ".join(r["piece"] for r in taken if r["lang"] == lang).encode()[:size] for lang, _ in totals}


def language(samples: dict[str, bytes], text: Column, min_margin: float = 0.0) -> Column:
    """``text``'s language as a struct ``(lang, score, sure)``.

    ``score``, from 0 to 1, is the share of bytes that the best language saves
    over the second; ``sure`` tells whether it reaches ``min_margin``, and is
    false where two languages tie, which very short texts often do.  A tie goes
    to the language that ``samples`` has first.  Null texts, texts without a
    letter and empty ``samples`` give ``und`` with score 0.
    """
    letters = F.when(text.rlike(r"\p{L}"), _letters(text)).cast("binary")

    @F.arrow_udf("lang string, score double, sure boolean")
    def smallest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import zstandard as zstd

        # a table size that suits the samples, so that starting on a short text is cheap
        settings = zstd.ZstdCompressionParameters(
            window_log=17, hash_log=14, chain_log=14, search_log=3, min_match=4, strategy=zstd.STRATEGY_LAZY,
            write_content_size=False, write_dict_id=False,
        )
        coders = []
        for lang, sample in samples.items():
            known = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            coders.append((lang, zstd.ZstdCompressor(compression_params=settings, dict_data=known)))

        def judge(data: bytes | None) -> dict:
            if data is None or not coders:
                return {"lang": UNKNOWN, "score": 0.0, "sure": False}
            sizes = [len(coder.compress(data)) for _, coder in coders]
            best, *others = sorted(sizes)
            score = 1 - best / others[0] if others else 1.0
            return {"lang": coders[sizes.index(best)][0], "score": score, "sure": score > 0 and score >= min_margin}

        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("sure", pa.bool_())])
        for batch in texts:
            yield pa.array([judge(x.as_py()) for x in batch], kind)

    return smallest(letters)
