"""Detect licences by the digest of their canonical text.

Canonicalisation follows the SPDX matching guidelines: case, whitespace, punctuation, list markers,
copyright lines and spelling variants are ignored. Any other change of wording prevents a match, so
all matches are exact. Everything runs as Spark SQL expressions, and joins use only the digests.
"""

from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.llm.frames import checkpoint_to_scratch
from crewmart.llm.license_digests import LONG_LICENSE_DIGESTS
from crewmart.operators.frames import with_columns_evaluated_once
from crewmart.storage.files import escape_glob

# Broadcast catalogues with up to this many digests (about 15 MB).
MAX_BROADCAST_DIGESTS = 100_000

# Maps variant word stems to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancell": "cancel",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Templates for the optional title above a licence text, formatted with the licence identifier.
TITLES = ["", "{0} License", "The {0} License", "The {0} License ({0})"]

# Opening phrases of one-line notices, and the aliases accepted for each licence identifier.
NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
]
NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": [],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Matches the characters before the first word of a line, such as comment markers.
_LINE_PREFIX = r"\n[^\p{L}\p{N}(©\n]*+"
# A copyright line needs a symbol, a year or a placeholder. "Copyright notice ..." and
# "(c) You may ..." are part of the licence text.
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+(?:\d{4}|copyright))[^\n]*+"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"


def canonical_lines(text: Column | str) -> Column:
    """Reduce each line to lowercase letters and digits, removing copyright lines and list markers."""
    lowered = F.replace(
        F.lower(F.concat_ws("", F.lit("\n"), text)), F.lit("\r"), F.lit("\n")
    )
    stripped = F.regexp_replace(
        lowered, f"{_LINE_PREFIX}(?:{_COPYRIGHT}|{_LIST_MARKER})", "\n"
    )
    return F.regexp_replace(
        F.replace(stripped, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]++", ""
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue.

    Short licences, headers and notices are stored as text, and long licences as digests. To detect
    more, union the result with ``read_catalogue``, for instance run on the SPDX licence list.
    """
    entries = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for file in (resources.files(__package__) / "license_texts").iterdir():
        license_id, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(
            "utf-8"
        )
        entries += [
            (license_id, f"{title.format(license_id)}\n{text}") for title in TITLES
        ]
    for license_id, aliases in LICENSE_NAMES.items():
        notice_variants = product(
            NOTICE_SUBJECTS,
            NOTICE_VERBS,
            ["", "a", "the"],
            [license_id, *aliases],
            ["", "license"],
        )
        entries += [(license_id, " ".join(words)) for words in notice_variants]
        entries.append((license_id, f"SPDX-License-Identifier: {license_id}"))
    rows = [(license_id, text, None) for license_id, text in entries]
    rows += [(license_id, None, digest) for license_id, digest in LONG_LICENSE_DIGESTS]
    columns = list(map(list, zip(*rows)))
    return spark.createDataFrame(pa.table(columns, ["license_id", "text", "digest"]))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one text file per licence, named after its identifier."""
    license_id = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    files_df = spark.read.text(escape_glob(folder), wholetext=True)
    null_digest = F.lit(None).cast("string").alias("digest")
    return files_df.select(
        license_id.alias("license_id"), F.col("value").alias("text"), null_digest
    )


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document's full text, and each of its complete lines, against ``catalogue``.

    The result has ``doc_id``, the ``digest`` of the canonical text, the ``license_id`` matching the
    full text, if any, and ``notices``, a sorted array of the licences matched by individual lines.
    ``catalogue`` has ``license_id`` and ``text``. An entry with null text may provide a precomputed
    ``digest`` instead, for full-text matching.

    A text that is null or empty after canonicalisation has a null digest and matches nothing; such
    catalogue entries never match either. If entries share a digest, the smallest id is used. Long
    texts are not truncated. Rows are deduplicated by id (including null ids) and canonical text.
    Other columns are ignored, and empty input returns no rows.
    """
    texts_df = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    lookup_df, max_entry_bytes = _build_digest_lookup(catalogue)
    # The first line is always empty, so its row is used for the full-text match.
    exploded_lines = F.posexplode(F.split("lines", "\n")).alias("number", "line")
    lines_df = _with_digests(texts_df).select(
        "doc_id", "digest", "variants", exploded_lines
    )
    is_full_text = F.col("number") == 0
    # Normalising spelling never halves a line, so lines over twice the longest entry cannot match.
    is_candidate = F.octet_length("line").between(1, 2 * max_entry_bytes)
    return (
        lines_df.filter(is_full_text | is_candidate)
        .withColumn(
            "key",
            F.when(is_full_text, F.col("digest")).otherwise(_compute_digest("line")),
        )
        .join(lookup_df, "key", "left")
        .filter(is_full_text | F.col("license_id").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(is_full_text, F.col("license_id"))).alias("license_id"),
            F.array_sort(
                F.collect_set(F.when(~is_full_text, F.col("license_id")))
            ).alias("notices"),
        )
    )


def _with_digests(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its canonical ``lines``, its spelling ``variants`` and its ``digest``.

    The full-text digest treats a standalone "All rights reserved" line as a copyright line.
    """
    df = with_columns_evaluated_once(df, {"lines": canonical_lines("text")}).drop(
        "text"
    )
    letters = F.regexp_replace("lines", r"\n(?:allrightsreserved(?![^\n]))?", "")
    df = with_columns_evaluated_once(df, {"letters": letters})
    # Checking for a variant is several times cheaper than replacing it.
    spellings = F.array(*(F.lit(list(pair)) for pair in EQUIVALENT_SPELLINGS.items()))
    variants = F.filter(spellings, lambda pair: F.col("letters").contains(pair[0]))
    df = with_columns_evaluated_once(df, {"variants": variants})
    return with_columns_evaluated_once(df, {"digest": _compute_digest("letters")}).drop(
        "letters"
    )


def _compute_digest(letters: str) -> Column:
    """Normalise spelling in the column named by ``letters`` and return its SHA-256; null if empty."""
    normalized = F.aggregate(
        "variants", letters, lambda text, pair: F.replace(text, pair[0], pair[1])
    )
    return F.when(F.col(letters) != "", F.sha2(normalized, 256))


def _build_digest_lookup(catalogue: DataFrame) -> tuple[DataFrame, int]:
    """Return a lookup of one ``license_id`` per ``key``, and the largest canonical size in bytes."""
    entries_df = _with_digests(catalogue.select("license_id", "text"))
    keyed_df = entries_df.withColumn(
        "line", F.replace("lines", F.lit("\n"), F.lit(""))
    ).select(
        "license_id",
        F.coalesce("digest", _compute_digest("line")).alias("key"),
        F.octet_length("line").alias("length"),
    )
    if "digest" in catalogue.columns:
        precomputed_key = F.col("digest").cast("string").alias("key")
        digest_only_df = catalogue.filter(F.col("text").isNull()).select(
            "license_id", precomputed_key
        )
        keyed_df = keyed_df.unionByName(digest_only_df, allowMissingColumns=True)
    agg_exprs = [
        F.min("license_id").alias("license_id"),
        F.max("length").alias("length"),
    ]
    deduplicated_df = checkpoint_to_scratch(
        keyed_df.groupBy("key").agg(*agg_exprs), "licenses"
    )
    num_digests, max_entry_bytes = deduplicated_df.agg(
        F.count("*"), F.zeroifnull(F.max("length"))
    ).first()
    lookup_df = deduplicated_df.drop("length")
    return (
        F.broadcast(lookup_df) if num_digests <= MAX_BROADCAST_DIGESTS else lookup_df
    ), max_entry_bytes
