"""Match employer names from job postings against the company registry."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.config import MATCH_THRESHOLD
from leadmill.functions.similarity import lcs_length, match_score
from leadmill.operators.dedupe import (
    distinct_keys,
    prune_dense_matches,
    first_sightings,
    select_survivors,
)
from leadmill.operators.floods import has_dense_matches
from leadmill.operators.numbering import assign_ids, get_max_id
from leadmill.operators.postings import filter_named_postings
from leadmill.operators.relational import first_per_group, union_all
from leadmill.operators.sieve import narrowed
from leadmill.operators.similarity_join import (
    join_signed,
    similar_pairs,
    similarity_join,
)
from leadmill.parallel import run_concurrently, leaves_cores_idle
from leadmill.scratch import materialize

NEEDS_LOOKUP = "status IN ('pending', 'new')"

# Each step allows roughly one more edit for keys of typical length.
_THRESHOLD_STEP = 3


def score_pairs(
    pairs: DataFrame, a: str, b: str, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Add ``lcs``, ``score`` and ``is_match`` for the keys in columns ``a`` and ``b``."""
    return (
        pairs.withColumn("lcs", lcs_length(a, b))
        .withColumn("score", match_score(F.col("lcs"), a, b))
        .withColumn("is_match", F.col("score") >= threshold)
    )


def _find_matching_companies(
    keys: DataFrame,
    fuzzy_pairs: DataFrame,
    companies: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join each ``name_key`` to the companies that match it exactly or through ``fuzzy_pairs``."""
    exact_pairs = keys.filter("name_key <> ''").selectExpr(
        "name_key", "name_key AS normalized_key", "100D AS score"
    )
    matches = exact_pairs.union(fuzzy_pairs).join(companies, "normalized_key")
    return matches.selectExpr("name_key", "id AS company_id", "score", *carry)


def _select_best_match(matches: DataFrame) -> DataFrame:
    return first_per_group(matches, ["name_key"], [F.expr("-score"), "company_id"])


def match_candidates(
    keys: DataFrame, companies: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Return all candidate companies for each distinct ``name_key``, ranked by score and then id."""
    fuzzy_pairs = similarity_join(
        keys, companies.select("normalized_key").distinct(), threshold
    )
    matches = _find_matching_companies(keys, fuzzy_pairs, companies)
    key_window = Window.partitionBy("name_key")
    return matches.withColumns(
        {
            "match_rank": F.row_number().over(
                key_window.orderBy(F.desc("score"), "company_id")
            ),
            "candidates": F.count("*").over(key_window).cast("int"),
        }
    )


def best_matches(
    keys: DataFrame,
    companies: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    carry: Sequence[str] = (),
    signed: DataFrame | None = None,
) -> DataFrame:
    """Return the best ``company_id`` and ``score`` per matched ``name_key``. Ties go to the lowest id.

    ``keys`` must be distinct. ``carry`` lists additional company columns to include. An exact match
    always ranks first, so only keys missing from the registry enter the similarity join. Densely
    matching keys are searched at progressively lower thresholds: a key drops out at the first
    threshold that yields a match, since all better or tied matches have been found by then.

    Pass the registry's ``sign_keys`` output as ``signed`` to avoid recomputing its signatures.
    """
    registry_keys = companies.selectExpr("normalized_key AS name_key").distinct()
    join_fn, registry = (
        (similarity_join, registry_keys) if signed is None else (join_signed, signed)
    )
    unmatched_keys = keys.join(registry_keys, "name_key", "left_anti")
    fuzzy_pair_dfs = []
    if has_dense_matches(keys, threshold):
        for step_threshold in range(100 - _THRESHOLD_STEP, threshold, -_THRESHOLD_STEP):
            fuzzy_pair_dfs.append(
                materialize(
                    join_fn(unmatched_keys, registry, step_threshold), "near-keys"
                )
            )
            matched_keys = fuzzy_pair_dfs[-1].selectExpr("left_key AS name_key")
            unmatched_keys = materialize(
                unmatched_keys.join(matched_keys, "name_key", "left_anti"), "keys"
            )
    fuzzy_pair_dfs.append(join_fn(unmatched_keys, registry, threshold))
    return _select_best_match(
        _find_matching_companies(keys, union_all(fuzzy_pair_dfs), companies, carry)
    )


def link_to_registry(
    df: DataFrame,
    companies: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    carry: Sequence[str] = (),
    signed: DataFrame | None = None,
) -> DataFrame:
    """Add the ``best_matches`` columns and a ``match_type`` to ``df``, which may have duplicate keys."""
    df = materialize(df, "keyed", companies.sparkSession)
    keys = materialize(df.select("name_key").distinct(), "keys")
    matches = materialize(
        best_matches(keys, companies, threshold, carry, signed), "best-matches"
    )
    return df.join(matches, "name_key", "left").selectExpr(
        "*",
        "CASE WHEN score = 100 THEN 'exact' WHEN score < 100 THEN 'fuzzy' ELSE 'none' END"
        " AS match_type",
    )


def route_by_cache_status(matched: DataFrame) -> DataFrame:
    """Replace ``passed_lookup`` with a cache ``status``. Only new and pending rows need a lookup."""
    return matched.selectExpr(
        "* EXCEPT (passed_lookup)",
        """CASE
            WHEN company_id IS NULL THEN 'new'
            WHEN lower(passed_lookup) = 'yes' THEN 'cached_yes'
            WHEN lower(passed_lookup) = 'no' THEN 'cached_no'
            ELSE 'pending'
        END AS status""",
    )


@dataclass(frozen=True)
class Employers:
    """One posting per employer (``survivors``) and fuzzy matches for unregistered keys (``near``).

    For a series of runs, ``near`` also includes matches against the survivors of the other runs, so
    it stays complete as long as only those survivors are added to the registry.
    """

    survivors: DataFrame
    near: DataFrame


def find_employers(
    postings: DataFrame,
    companies: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    within: Sequence[str] = (),
    signatures: Callable[[], DataFrame] | None = None,
) -> Employers:
    """Deduplicate ``postings`` and fuzzy-match survivors that have no exact match in the registry.

    If cores would otherwise be idle, matching runs concurrently with deduplication, with the same result.
    ``signatures`` loads the registry's precomputed ``sign_keys`` output, if available.
    """

    def find_first_occurrences() -> DataFrame:
        occurrences = first_sightings(
            filter_named_postings(postings).drop("company"), within=within
        )
        return prune_dense_matches(occurrences, threshold, within=within)

    first_occurrences, signed = run_concurrently(
        postings.sparkSession, find_first_occurrences, signatures or (lambda: None)
    )
    registry_keys = companies.selectExpr("normalized_key AS name_key").distinct()
    join_fn, registry = (
        (similarity_join, registry_keys) if signed is None else (join_signed, signed)
    )

    def deduplicate() -> DataFrame:
        return select_survivors(
            first_occurrences,
            similar_pairs(distinct_keys(first_occurrences, within), threshold),
            within=within,
        )

    def find_fuzzy_pairs(df: DataFrame) -> DataFrame:
        unmatched_keys = materialize(
            distinct_keys(df, within).join(registry_keys, "name_key", "left_anti"),
            "keys",
        )
        fuzzy_pairs = join_fn(unmatched_keys, registry, threshold)
        if within:
            symmetric_pairs_expr = "stack(2, key_a, key_b, score, key_b, key_a, score)"
            fuzzy_pairs = fuzzy_pairs.union(
                similar_pairs(unmatched_keys, threshold).selectExpr(
                    symmetric_pairs_expr
                )
            )
        return materialize(fuzzy_pairs, "near-keys")

    if leaves_cores_idle(first_occurrences):
        return Employers(
            *run_concurrently(
                postings.sparkSession,
                deduplicate,
                lambda: find_fuzzy_pairs(first_occurrences),
            )
        )
    survivors = deduplicate()
    return Employers(survivors, find_fuzzy_pairs(survivors))


def classify_employers(employers: Employers, companies: DataFrame) -> DataFrame:
    """Return the survivors with their best-matching ``company_id``, ``score`` and cache ``status``."""
    keys = employers.survivors.select("name_key")
    candidates = narrowed(
        companies, keys.union(employers.near.select("right_key")), "normalized_key"
    )
    matches = _select_best_match(
        _find_matching_companies(keys, employers.near, candidates, ["passed_lookup"])
    )
    return route_by_cache_status(employers.survivors.join(matches, "name_key", "left"))


def resolve(
    employers: Employers, companies: DataFrame, last_id: int | None = None
) -> DataFrame:
    """Materialize ``classify_employers`` and assign the next available company ids to new employers.

    Survivors never match each other, so a company inserted for one cannot match another. A single
    join against the existing registry is therefore equivalent to inserting them sequentially.
    New ids start after ``last_id``, which is required if companies have ever been deleted.
    """
    last_id = get_max_id(companies) if last_id is None else last_id
    numbered = assign_ids(
        classify_employers(employers, companies),
        ["seq"],
        last_id,
        "new_id",
        where="status = 'new'",
    )
    return numbered.selectExpr(
        "* EXCEPT (company_id, new_id)", "coalesce(company_id, new_id) AS company_id"
    )


def resolve_postings(
    postings: DataFrame, companies: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Run ``find_employers`` followed by ``resolve``."""
    return resolve(find_employers(postings, companies, threshold), companies)


def classification_summary(postings: DataFrame, classified: DataFrame) -> DataFrame:
    """Return a single row with posting counts, counts by status and the number of lookups required."""
    statuses = postings.selectExpr("string(NULL) AS status").union(
        classified.select("status")
    )
    return statuses.selectExpr(
        "count_if(status IS NULL) AS scraped",
        "count(status) AS after_dedupe",
        "count_if(status = 'cached_yes') AS cached_yes",
        "count_if(status = 'cached_no') AS cached_no",
        "count_if(status = 'pending') AS pending",
        "count_if(status = 'new') AS new_companies",
        f"count_if({NEEDS_LOOKUP}) AS to_enrich",
    )
