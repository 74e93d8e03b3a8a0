"""License detection: find the license a file declares or inherits from its parent directories.

Text passages are represented as sparse TF-IDF vectors and compared with templates by cosine
similarity. A term's weight is the square root of its count times its IDF across licenses;
out-of-vocabulary terms get the maximum IDF. A match must also contain at least half of the
template's terms, so that a single word such as the German "mit" is not a false positive. Scoring
uses only Spark expressions.

In a regular file, any sentence or paragraph can match as a license notice. Licenses quote and reuse
each other's text, so a license file must instead match on its full text or its title.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    from_json,
    inline,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from factorloom.llm.license_templates import (
    FULL_TEXTS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    TITLES,
)
from factorloom.llm.tables import materialize
from factorloom.llm.words import evaluate_once, text_digest, text_or_empty
from factorloom.operators.joins import lookup_join

_TERM = r"[0-9]+(?:\.[0-9]+)?|[a-zÀ-῿぀-힯]+"
_SENTENCE_END = r"\n|[.!?] "
_BLANK_LINE = r"\n[ \t\r#*/;-]*\n"
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/.]*)?(\.(txt|md|rst|lesser))?$"
# Copyright lines and URLs, which vary between copies of the same license.
_COPYRIGHT_OR_URL = r"(?m)^[ \t]*(copyright +(\(c\)|©|[0-9])|©).*|https?://\S+"
_SPDX_TAG = r"SPDX-License-Identifier: *([\w.+()-]+(?: +(?:OR|AND|WITH) +[\w.+()-]+)*+)"
_FILE_KEY = ["doc_id", "path"]
_POSTING_SCHEMA = (
    "term string, template int, license string, norm double, n_terms int, factor double"
)


class TemplateIndex:
    """L2-normalized TF-IDF vectors of (license, text) templates. Size is independent of the corpus."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.licenses = [name for name, _ in templates]
        term_counts = [
            Counter(re.findall(_TERM, text.lower())) for _, text in templates
        ]
        license_terms = {
            (name, term)
            for name, terms in zip(self.licenses, term_counts)
            for term in terms
        }
        self.unknown_idf = 1 + math.log(1 + len(set(self.licenses)))
        self.idf = {
            term: self.unknown_idf - math.log(1 + n_licenses)
            for term, n_licenses in Counter(term for _, term in license_terms).items()
        }
        weights = [
            {t: math.sqrt(n) * self.idf[t] for t, n in terms.items()}
            for terms in term_counts
        ]
        self.norms = [math.hypot(*vector.values()) for vector in weights]
        self.vectors = [
            {term: weight / norm for term, weight in vector.items()}
            for vector, norm in zip(weights, self.norms)
        ]

    def key_terms(self, min_cosine: float) -> list[str]:
        """Return the prefix filter terms, at least one of which must appear in any match.

        A template's more common terms cannot reach `min_cosine` on their own.
        """
        prefix_terms = set()
        for vector in self.vectors:
            squared_norm = 0.0
            for term in sorted(
                vector, key=lambda term: (self.idf[term], len(term), term)
            ):
                squared_norm += vector[term] ** 2
                if squared_norm >= min_cosine**2 - 1e-9:
                    prefix_terms.add(term)
        return sorted(prefix_terms)

    def postings(self) -> Column:
        """Return the inverted index as a constant array with one entry per (template, term).

        `factor` is the multiplier for the square root of the term's count in a passage.
        """
        rows = [
            {"term": term, "template": i, "license": name, "norm": norm}
            | {"n_terms": len(vector), "factor": weight * self.idf[term]}
            for i, (name, norm, vector) in enumerate(
                zip(self.licenses, self.norms, self.vectors)
            )
            for term, weight in vector.items()
        ]
        return from_json(lit(json.dumps(rows)), f"array<struct<{_POSTING_SCHEMA}>>")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.75,
    full_texts: Sequence[tuple[str, str]] = FULL_TEXTS,
    min_file_cosine: float = 0.9,
) -> DataFrame:
    """Detect the license of each file from its doc_id, path and text.

    Returns doc_id, path, `license`, `cosine`, `origin`, `declared_in` and `spdx_tag`.

    A notice anywhere in the file's own text takes precedence (origin "own"). Otherwise the license
    comes from the nearest ancestor directory with a LICENSE or COPYING file ("inherited"). An
    unrecognized license file still overrides those higher up, and yields a null license. If neither
    applies, the origin is "none". With multiple matches, a license grant ranks above "all rights
    reserved", then the longer match wins. `spdx_tag` is the file's first SPDX expression verbatim,
    such as "MIT OR Apache-2.0".

    A license file must reach `min_file_cosine`, either between its full text and one of `full_texts`
    or `templates`, or between one of its first two paragraphs and the title of a long license.

    Paths are slash-separated. A null path inherits no license, and a null text declares none. The
    output has one row per input row, so empty input gives empty output. Rows with the same doc_id
    and path are treated as one file. Extra columns are ignored and cannot cause name collisions.
    Each task holds a few copies of a single text in memory.
    """
    text = col("text")
    is_license = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    lower_text = evaluate_once(lower(text_or_empty())).alias("text")
    regular_files = files.where(~is_license).select(*_FILE_KEY, lower_text)
    cleaned_text = regexp_replace(text, _COPYRIGHT_OR_URL, "")
    license_files = (
        files.where(is_license)
        .select(*_FILE_KEY, lower_text)
        .withColumn("text", cleaned_text)
    )
    license_files = materialize(license_files, "license-files")

    paragraphs = split(text, _BLANK_LINE)
    first_paragraphs = F.slice(
        F.filter(paragraphs, lambda paragraph: paragraph.rlike(_TERM)), 1, 2
    )
    matches = (
        _match_templates(
            regular_files,
            concat(split(text, _SENTENCE_END), paragraphs),
            templates,
            min_cosine,
        )
        .union(
            _match_templates(
                license_files, array(text), [*full_texts, *templates], min_file_cosine
            )
        )
        .union(
            _match_templates(license_files, first_paragraphs, TITLES, min_file_cosine)
        )
    )
    best_matches = materialize(
        matches.groupBy(*_FILE_KEY).agg(F.max("match").alias("match")),
        "license-matches",
    )
    spdx_tag = when(
        text.contains("SPDX-"), nullif(regexp_extract(text, _SPDX_TAG, 1), lit(""))
    )
    scanned = lookup_join(
        files.select(*_FILE_KEY, spdx_tag.alias("spdx_tag")),
        best_matches,
        _FILE_KEY,
        "left",
    )
    folder_parts = array_remove(split(regexp_extract("path", "^(.*)/", 1), "/"), "")
    scanned = materialize(scanned.withColumn("folder", folder_parts), "scanned-files")

    folder_licenses = (
        scanned.where(is_license)
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.max(struct("match", "path")).alias("parent"))
    )
    depths = sequence(lit(0), size("folder"))
    ancestors = explode(transform(depths, lambda depth: F.slice("folder", 1, depth)))
    folder_ancestors = (
        scanned.select("folder").dropna().distinct().withColumn("ancestor", ancestors)
    )
    inherited_licenses = (
        lookup_join(folder_ancestors, folder_licenses, ["ancestor"])
        .groupBy("folder")
        .agg(max_by("parent", size("ancestor")).alias("parent"))
    )

    has_own_match = col("match").isNotNull()
    has_parent = col("parent").isNotNull()
    resolved = when(has_own_match, struct("match", "path")).otherwise(col("parent"))
    return lookup_join(scanned, inherited_licenses, ["folder"], "left").select(
        *_FILE_KEY,
        resolved.match.license.alias("license"),
        resolved.match.cosine.alias("cosine"),
        when(has_own_match, "own")
        .when(has_parent, "inherited")
        .otherwise("none")
        .alias("origin"),
        resolved.path.alias("declared_in"),
        "spdx_tag",
    )


def _match_templates(
    files: DataFrame,
    passages_col: Column,
    templates: Sequence[tuple[str, str]],
    min_cosine: float,
) -> DataFrame:
    """Return the best template `match` for each passage in the array `passages_col`, if any."""
    index = TemplateIndex(templates)
    single_row = files.sparkSession.range(1, numPartitions=1)
    idf_map = from_json(lit(json.dumps(index.idf)), "map<string, double>")
    idf = broadcast(single_row.select(explode(idf_map).alias("term", "idf")))
    postings = broadcast(single_row.select(inline(index.postings())))

    # Deduplicate passages by digest so a notice repeated in millions of files is scored only once.
    digest = text_digest(concat_ws(" ", "known")).alias("key")
    passages = materialize(
        _filter_candidate_passages(files, passages_col, index, min_cosine).select(
            "*", digest
        ),
        "license-passages",
    )
    passage_key = ["key", "n_unknown"]
    distinct_passages = passages.select(*passage_key, "known").distinct()
    term_counts = (
        distinct_passages.withColumn("term", explode("known"))
        .groupBy(*passage_key, "term")
        .count()
    )
    squared_norm = (
        F.sum(col("count") * col("idf") ** 2) + col("n_unknown") * index.unknown_idf**2
    )
    norms = (
        term_counts.join(idf, "term")
        .groupBy(*passage_key)
        .agg(sqrt(squared_norm).alias("length"))
    )
    dot_products = (
        term_counts.join(postings, "term")
        .groupBy(*passage_key, "template", "license", "norm", "n_terms")
        .agg(
            F.sum(sqrt("count") * col("factor")).alias("product"), count("*").alias("n")
        )
        .where("2 * n >= n_terms")
    )
    best_matches = (
        dot_products.join(norms, passage_key)
        .withColumn("cosine", F.round(col("product") / col("length"), 6))
        .where(col("cosine") >= min_cosine)
        .groupBy(*passage_key)
        .agg(F.max(struct("cosine", "norm", "license")).alias("best"))
        .select(*passage_key, "best.*")
    )
    is_grant = col("license") != ALL_RIGHTS_RESERVED
    strength = col("cosine") * col("norm")
    match = struct(
        is_grant.alias("is_grant"), strength.alias("strength"), "license", "cosine"
    )
    return lookup_join(passages, best_matches, passage_key).select(
        *_FILE_KEY, match.alias("match")
    )


def _filter_candidate_passages(
    files: DataFrame, passages_col: Column, index: TemplateIndex, min_cosine: float
) -> DataFrame:
    """Return the `known` terms and out-of-vocabulary term count of each passage that could match.

    Neither filter produces false negatives. Unknown terms have the maximum IDF, so the fraction of
    known terms is an upper bound on the squared cosine.
    """
    text = col("text")
    known_terms = F.filter("terms", lambda term: term.isin(sorted(index.idf)))
    return (
        files.select(*_FILE_KEY, explode(passages_col).alias("text"))
        .select(
            *_FILE_KEY,
            evaluate_once(regexp_extract_all(text, lit(_TERM), 0)).alias("terms"),
        )
        .select(
            *_FILE_KEY,
            size("terms").alias("n_terms"),
            evaluate_once(known_terms).alias("known"),
        )
        .where(size("known") >= min_cosine**2 * col("n_terms"))
        .where(exists("known", lambda term: term.isin(index.key_terms(min_cosine))))
        .select(
            *_FILE_KEY, "known", (col("n_terms") - size("known")).alias("n_unknown")
        )
    )
