"""License detection by TF-IDF cosine similarity to templates, with directory-level inheritance.

1. Extract *notices* in a single pass over the documents: headers, other spans of legal text, and
   the full contents of license files. The documents themselves are not shuffled.
2. Convert each distinct notice to a sparse vector of unigrams and bigrams. Join it to the templates
   on the term to compute its cosine similarity to every template that shares at least one term.
3. For files that declare no license, inherit from the license file in the nearest enclosing directory,
   found by joining each distinct directory's ancestors to the directories that contain one.

All steps are implemented as Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.llm.license_texts import PROPRIETARY_LICENSE, TEMPLATES, full_texts
from leadmill.operators.relational import skew_join, first_per_group, last_per
from leadmill.parallel import repartition_if_small
from leadmill.scratch import materialize

UNRECOGNISED_LICENSE = "NOASSERTION"

# Keyword stems that appear every few lines in legal text but rarely elsewhere.
_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "warrant",
)
_KEYWORD_PATTERN = f"(?:{'|'.join(_KEYWORDS)})"
# A notice is a sentence containing a keyword, or a block extending from one through all nearby keywords.
_UP_TO_KEYWORD_PATTERN = rf"(?<![^\n.!?])[^\n.!?]*?{_KEYWORD_PATTERN}"
_REST_OF_SENTENCE_PATTERN = r"[^\n]*?(?=(?<!\bv)[.!?]\s|\n|$)"
_SENTENCE_PATTERN = _UP_TO_KEYWORD_PATTERN + _REST_OF_SENTENCE_PATTERN
_BLOCK_PATTERN = rf"{_UP_TO_KEYWORD_PATTERN}(?:(?s:.{{0,400}}?){_KEYWORD_PATTERN}){{1,60}}{_REST_OF_SENTENCE_PATTERN}"
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser|lib))?$"
)
_LICENSE_DECLARATION_PATTERN = r"spdx-license-identifier|licen[cs]ed under|(released|distributed) under .*licen[cs]e"

# Notices and templates above this character count are treated as full license texts. They are weighted
# and compared only with each other, and need a higher similarity because any two share most of their words.
_LONG_TEXT, _LONG_TEXT_COSINE = 4000, 0.88
_TERM_KEYS = ["is_long", "term"]


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    templates = (*TEMPLATES, *full_texts().items())
    rows = (
        F.struct(F.lit(spdx).alias("license"), F.lit(text).alias("text"))
        for spdx, text in templates
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.7
) -> DataFrame:
    """Detect the license of each row in ``files``, which has ``doc_id``, ``path`` and ``text`` columns.

    Returns ``doc_id``, ``path``, ``license``, ``cosine``, ``found_in`` (the path of the file that
    declares the license) and ``origin`` (``header``, ``license_file`` or ``inherited``). The last four
    are null if no license applies. Among a file's notices that reach ``min_cosine``, the one sharing
    the most terms with its template is selected. Ties are broken by similarity, then license name, and
    any license takes precedence over a bare "all rights reserved". A long license file is matched only
    on notices that cover much or all of it, so licenses it merely mentions are ignored. An unmatched
    license file, or a header declaring an unknown license, yields ``NOASSERTION``, which overrides
    licenses from ancestor directories.

    ``templates`` has ``license`` and ``text`` columns, with any number of variants per license. Term
    weights depend only on the templates, so a file's result does not change as the corpus grows.

    Null or empty texts have no notices, and rows with a null path do not inherit a license. Every input
    row produces an output row, including duplicate rows and duplicate or null ids. Other columns are
    ignored. Empty input returns no rows. Very long texts are scanned in full, and only their notices
    are retained.
    """
    if templates is None:
        templates = standard_templates(files.sparkSession)
    scanned = materialize(_with_notices(files), "notices")
    notices = scanned.select("file", F.explode("notices").alias("text")).withColumn(
        "notice", F.md5("text")
    )
    matches = _match_templates(
        notices.select("notice", "text").distinct(), templates, min_cosine
    )
    match_order = [
        F.col("license") == PROPRIETARY_LICENSE,
        -F.col("shared_terms"),
        -F.col("cosine"),
        "license",
    ]
    best_matches = first_per_group(
        skew_join(notices.drop("text"), matches, ["notice"], "inner"),
        ["file"],
        match_order,
    )
    has_declaration = F.exists(
        "notices", lambda notice: notice.rlike(_LICENSE_DECLARATION_PATTERN)
    )
    detected = (
        scanned.withColumn("declares", has_declaration)
        .drop("notices")
        .join(best_matches, "file", "left")
    )
    is_unknown = F.col("declares") & (
        F.coalesce("license", F.lit(PROPRIETARY_LICENSE)) == PROPRIETARY_LICENSE
    )
    license = F.when(is_unknown, UNRECOGNISED_LICENSE).otherwise(F.col("license"))
    detected = detected.withColumns(
        {"license": license, "cosine": F.when(~is_unknown, F.col("cosine"))}
    )
    detected = materialize(detected, "stated")

    license_files = detected.filter("is_license_file").select(
        "directory",
        F.coalesce("license", F.lit(UNRECOGNISED_LICENSE)).alias("license"),
        "cosine",
        "path",
    )
    dir_licenses = first_per_group(
        license_files,
        ["directory"],
        [F.isnull("cosine"), -F.col("cosine"), "path", "license"],
    )
    finding_sql = """CASE
        WHEN is_license_file THEN struct(coalesce(license, '{unrecognised}') AS license, cosine,
                                         path AS found_in, 'license_file' AS origin)
        WHEN license IS NOT NULL THEN struct(license, cosine, path AS found_in, 'header' AS origin)
        ELSE inherited END"""
    return (
        skew_join(
            detected,
            _inherit_directory_licenses(
                detected.select("directory").distinct(), dir_licenses
            ),
            ["directory"],
        )
        .withColumn(
            "finding", F.expr(finding_sql.format(unrecognised=UNRECOGNISED_LICENSE))
        )
        .select("doc_id", "path", "finding.*")
    )


def _with_notices(files: DataFrame) -> DataFrame:
    lowercased = repartition_if_small(files.select("doc_id", "path", "text")).select(
        "doc_id",
        "path",
        F.lower("text").alias("text"),
        F.coalesce(F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)).alias(
            "is_license_file"
        ),
    )
    has_keyword = F.expr(
        " OR ".join(f"contains(text, '{keyword}')" for keyword in _KEYWORDS)
    )
    extracts = (
        F.regexp_extract_all("text", F.lit(pattern), 0)
        for pattern in (_SENTENCE_PATTERN, _BLOCK_PATTERN)
    )
    notices = F.when(has_keyword, F.concat(*extracts)).otherwise(F.array())
    min_length = F.when(
        F.col("is_license_file"), F.octet_length("text") / 4 - 250
    ).otherwise(0)
    notices = F.filter(notices, lambda notice: F.octet_length(notice) >= min_length)
    full_text = F.array_compact(
        F.array(F.when(F.col("is_license_file"), F.col("text")))
    )
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), "path"), r"/(\.?/)+", "/")
    return lowercased.select(
        F.monotonically_increasing_id().alias("file"),
        "doc_id",
        "path",
        "is_license_file",
        F.regexp_replace(normalized_path, "/[^/]*$", "").alias("directory"),
        F.array_union(full_text, notices).alias("notices"),
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` per key and ``term`` (unigram or bigram)."""
    words = texts.select(
        *keys,
        (F.length("text") > _LONG_TEXT).alias("is_long"),
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0).alias(
            "words"
        ),
    )
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, next) -> concat(word, ' ', next))"
    terms = words.selectExpr(
        *keys, "is_long", f"explode(concat(words, array_compact({bigrams}))) AS term"
    )
    return terms.groupBy(*keys, *_TERM_KEYS).agg((1 + F.log(F.count("*"))).alias("tf"))


def _l2_normalize(weight: Column, vector_key: str) -> Column:
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(vector_key)))


def _build_template_vectors(templates: DataFrame) -> DataFrame:
    """Build L2-normalized TF-IDF vectors. ``idf`` treats each license as one document and is at least 1."""
    valid_templates = templates.select("license", "text").dropna().distinct()
    num_licenses = valid_templates.select("license").distinct().count()
    terms = _term_frequencies(
        valid_templates.withColumn("template", F.xxhash64("license", "text")),
        "template",
        "license",
    )
    idf = terms.groupBy(_TERM_KEYS).agg(
        (1 + F.log(num_licenses / F.count_distinct("license"))).alias("idf")
    )
    vectors = terms.join(idf, _TERM_KEYS).withColumn(
        "weight", _l2_normalize(F.col("tf") * F.col("idf"), "template")
    )
    return materialize(vectors.drop("tf").hint("rebalance"), "templates")


def _match_templates(
    notices: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the most similar template for each notice, if it meets the similarity threshold.

    Out-of-vocabulary terms, such as names, get an IDF of 1.
    """
    template_vectors = _build_template_vectors(templates)
    terms = skew_join(
        _term_frequencies(notices, "notice"),
        template_vectors.select(*_TERM_KEYS, "idf").distinct(),
        _TERM_KEYS,
    )
    notice_weight = _l2_normalize(F.col("tf") * F.coalesce("idf", F.lit(1.0)), "notice")
    similarities = (
        terms.select("notice", *_TERM_KEYS, notice_weight.alias("share"))
        .join(template_vectors, _TERM_KEYS)
        .groupBy("notice", "is_long", "template", "license")
        .agg(
            F.expr("round(sum(share * weight), 9) AS cosine"),
            F.count("*").alias("shared_terms"),
        )
        .filter(
            f"cosine >= {min_cosine} AND (NOT is_long OR cosine >= {_LONG_TEXT_COSINE})"
        )
        .drop("is_long", "template")
    )
    return first_per_group(
        similarities, ["notice"], [-F.col("cosine"), "license", "shared_terms"]
    )


def _inherit_directory_licenses(
    directories: DataFrame, dir_licenses: DataFrame
) -> DataFrame:
    """Resolve each directory's license from its own license file or that of its nearest ancestor."""
    ancestors = directories.selectExpr(
        "directory", "split(directory, '/') AS names"
    ).selectExpr(
        "directory",
        "explode(transform(names, (_, at) -> array_join(slice(names, 1, at + 1), '/'))) AS ancestor",
    )
    candidates = skew_join(
        ancestors,
        dir_licenses.withColumnRenamed("directory", "ancestor"),
        ["ancestor"],
        "inner",
    )
    return last_per(candidates, ["directory"], [F.length("ancestor")]).selectExpr(
        "directory",
        "struct(license, cosine, path AS found_in, 'inherited' AS origin) AS inherited",
    )
