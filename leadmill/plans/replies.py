"""Derive the latest results from the landed responses of the lookup services.

The response tables grow without bound. A job passes in its requests so that unrelated responses are
filtered out before they are shuffled or parsed. On large tables the prefilter lets a few false positive
keys through, each with all of its responses; the job's join with its requests removes them.
"""

from pyspark.sql import DataFrame

from leadmill.config import Settings
from leadmill.operators import discovery, enrichment
from leadmill.operators.sieve import prefilter_by_keys
from leadmill.parallel import leaves_cores_idle
from leadmill.schemas import ENRICHMENT_RESPONSES, FINDER_RESPONSES, VERIFICATIONS
from leadmill.scratch import materialize
from leadmill.sources.inputs import Inputs


def get_latest_verdicts(
    inputs: Inputs, settings: Settings = Settings(), requests: DataFrame | None = None
) -> DataFrame:
    """Return the latest lookup verdict for each ``request_key``, optionally prefiltered by ``requests``."""
    responses = inputs.read(ENRICHMENT_RESPONSES)
    if requests is not None:
        responses = prefilter_by_keys(responses, requests.select("request_key"))
    return enrichment.compute_clean_verdicts(
        enrichment.parse_latest_records(responses),
        inputs.blocklist,
        settings.max_employees,
    )


def get_latest_finder_results(
    inputs: Inputs, settings: Settings = Settings(), requests: DataFrame | None = None
) -> DataFrame:
    """Return each answered finder request with its decision maker and their verifier status.

    If ``requests`` is given, the responses are prefiltered by its keys.
    """
    responses = inputs.read(FINDER_RESPONSES)
    verifications = inputs.read(VERIFICATIONS)
    if requests is not None:
        responses = prefilter_by_keys(
            responses, requests.select(*discovery.REQUEST_KEY)
        )
        if not leaves_cores_idle(responses):
            # Materialize because the responses are read three times: for request keys, people and emails.
            responses = materialize(responses, "finder-replies")
        verifications = prefilter_by_keys(
            verifications, responses.selectExpr("valid_email AS email")
        )
    return discovery.with_verifier_status(
        discovery.finder_answers(responses, settings.categories), verifications
    )
