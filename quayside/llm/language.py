"""Tell a text's language by compression.

Each language is a Zstandard raw-content dictionary made of its own text. A
text is compressed block by block with every dictionary; the language whose
dictionary gives the fewest bytes, compared with what it does for texts of other
languages, is the answer. If the runner-up is nearly as small, the answer is
marked as rejected.
"""

import re

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window, functions as F

UNDETERMINED = "und"
# A dictionary holds SAMPLE_TEXTS passages of PASSAGE characters at most.
SAMPLE_TEXTS = 400
RANKING_PARTS = 16
PASSAGE = 250
# Texts are compressed in short blocks, so that a block learns from the
# dictionary and not from the text before it.
BLOCK = 512
# No block speaks louder than this for its best language, however much of it
# the dictionary happens to hold word for word.
MAX_LEAD = 1.2
MIN_MARGIN = 0.005
# What a dictionary does for other languages is measured on about this many of their blocks.
FOREIGN_BLOCKS = 120
NOT_LETTERS = re.compile(r"[\W\d_]+")


def _plain(text: str) -> bytes:
    """Lower-case words only: case, digits and signs say little about language."""
    return NOT_LETTERS.sub(" ", text.lower()).encode()


def learn_dictionaries(labelled: DataFrame, text_column: str = "text",
                       language_column: str = "lang") -> dict[str, bytes]:
    """Each language's dictionary, from a bounded sample of its texts.

    The sample is the SAMPLE_TEXTS distinct texts with the smallest hashes, so
    it does not depend on partitioning and copies count once. Rows with a text
    that is null or has no letter, or with a null language, teach nothing; a
    table without usable rows gives no language. Dictionaries differ in size, as
    each holds its language's full sample.
    """
    known = (labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
             .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .withColumn("h", F.xxhash64("text")))
    chosen = known.select("lang", "h").distinct()
    # First within parts of a language, so that a common one is not ranked in a single task.
    for keys in (["lang", F.pmod("h", F.lit(RANKING_PARTS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("h"))
        chosen = chosen.withColumn("n", place).where(F.col("n") <= SAMPLE_TEXTS).drop("n")
    chosen = chosen.collect()
    if not chosen:
        return {}
    # A passage from the middle, where a text is least likely to be a heading. Only
    # words count, so that a long table of figures there does not leave it empty.
    start = F.greatest(F.lit(1), F.floor((F.length("words") - PASSAGE) / 2).cast("int"))
    rows = (known.where(F.col("h").isin([r["h"] for r in chosen]))
            .withColumn("words", F.trim(F.regexp_replace("text", r"[^\p{L}]+", " ")))
            .groupBy("lang", "h").agg(F.max(F.substring("words", start, F.lit(PASSAGE))).alias("passage"))
            .orderBy("lang", "h").collect())
    wanted = {(r["lang"], r["h"]) for r in chosen}
    texts: dict[str, list[str]] = {}
    for r in rows:
        if (r["lang"], r["h"]) in wanted:
            texts.setdefault(r["lang"], []).append(r["passage"])
    return {lang: b" ".join(map(_plain, parts)) for lang, parts in texts.items()}


def _compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for lang in sorted(dictionaries):
        settings = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=BLOCK, dict_size=len(dictionaries[lang]), min_match=3, write_content_size=0)
        content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings))
    return made


def _foreign_ratios(dictionaries: dict[str, bytes]) -> np.ndarray:
    """The compressed size of other languages' texts with each dictionary, as a
    ratio to their size without one.

    A larger dictionary compresses any text better. Sizes divided by this ratio
    can be compared, however much text a language has.
    """
    languages, tools = sorted(dictionaries), _compressors(dictionaries)
    if len(languages) < 2:
        return np.ones(len(languages))
    each = -(-FOREIGN_BLOCKS // len(languages))
    without, ratios = _compressors({"": b" "})[0], []
    for lang in languages:
        content = dictionaries[lang]
        step = max(BLOCK, len(content) // each)
        blocks = [content[i:i + BLOCK] for i in range(0, len(content), step)][:each]
        alone = sum(len(without.compress(b)) for b in blocks)
        ratios.append([sum(len(tool.compress(b)) for b in blocks) / alone for tool in tools])
    ratios = np.array(ratios)
    return (ratios.sum(axis=0) - ratios.diagonal()) / (len(languages) - 1)


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct for each text: ``language``, ``score`` (0 to 1) and ``rejected``.

    A text that is null or has no letter is 'und', score 0 and rejected; so is
    every text if there are no dictionaries. Ties go to the language first in
    alphabetical order and are rejected.
    """
    languages = sorted(dictionaries)
    foreign = _foreign_ratios(dictionaries)

    def predict(batches):
        tools = _compressors(dictionaries)
        for texts in batches:
            out = []
            for t in texts:
                if not languages or not t or not any(map(str.isalpha, t)):
                    out.append((UNDETERMINED, 0.0, True))
                    continue
                data = _plain(t)
                sizes = np.array([[len(tool.compress(data[i:i + BLOCK])) for tool in tools]
                                  for i in range(0, len(data), BLOCK)], float) / foreign
                total = np.minimum(sizes, sizes.min(axis=1, keepdims=True) * MAX_LEAD).sum(axis=0)
                best = int(total.argmin())
                lead = total / total[best] - 1
                narrow = len(lead) > 1 and np.delete(lead, best).min() < MIN_MARGIN
                out.append((languages[best], float(1 / np.exp(-60 * lead).sum()), bool(narrow)))
            yield pd.DataFrame(out, columns=["language", "score", "rejected"])

    # The hints that pandas_udf reads are set here, as they need names from above.
    from collections.abc import Iterator
    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(predict, "language string, score double, rejected boolean")(text)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``language``, ``score`` and ``rejected``.

    Only the id and the text are read. Repeated rows give repeated rows.
    """
    answer = language_of(F.col(text_column), dictionaries)
    return docs.select(F.col(id_column), answer.alias("_answer")).select(id_column, "_answer.*")
