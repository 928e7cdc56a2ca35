"""Default business rules and the settings that override them per run."""

from dataclasses import dataclass

# Search parameters for each scrape, listed in execution order.
ROLES = (
    "data engineer",
    "analytics engineer",
    "data analyst",
    "AI engineer",
    "AI consultant",
    "data consultant",
)
SITES = ("linkedin", "indeed")
COUNTRY = "USA"
LOOKBACK_HOURS = 24
RESULTS_PER_SEARCH = 50

# Minimum similarity score (0 to 100) for two name keys to match as the same employer.
MATCH_THRESHOLD = 90

# Legal suffixes stripped from the end of a company name.
LEGAL_SUFFIXES = (
    "bv",
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "group",
    "holding",
    "holdings",
    "inc",
    "incorporated",
    "l l c",
    "limited",
    "llc",
    "llp",
    "lp",
    "ltd",
    "nv",
    "pc",
    "plc",
    "pllc",
    "sa",
)

# Job boards and applicant-tracking hosts, used when the input has no blocked_domains table.
JOB_BOARD_DOMAINS = (
    "angel.co",
    "ashbyhq.com",
    "bamboohr.com",
    "breezy.hr",
    "builtin.com",
    "dice.com",
    "glassdoor.com",
    "greenhouse.io",
    "indeed.com",
    "jobvite.com",
    "lever.co",
    "linkedin.com",
    "monster.com",
    "simplyhired.com",
    "smartrecruiters.com",
    "wellfound.com",
    "workable.com",
    "ziprecruiter.com",
)

# Maximum headcount for a lead, and excluded company types in order of rejection-reason precedence.
MAX_EMPLOYEES = 50
EXCLUDED_KINDS = ("staffing", "nonprofit", "educational", "job_platform")

# Decision-maker categories in priority order, and the source tag for addresses from the email finder.
DECISION_MAKER_CATEGORIES = ("ceo", "operations", "marketing")
FINDER_SOURCE_TAG = "amf"

EXPORT_BATCH_SIZE = 1000
CAMPAIGN_ID = "campaign-1"


@dataclass(frozen=True)
class Settings:
    """Settings that can vary between deployments.

    Deduplication and registry matching share one threshold, which ensures that companies added
    in the same run do not match each other. If ``skip_known_emails`` is set, exports exclude
    addresses listed in the known_emails input table.
    """

    roles: tuple[str, ...] = ROLES
    sites: tuple[str, ...] = SITES
    country: str = COUNTRY
    lookback_hours: int = LOOKBACK_HOURS
    results_per_search: int = RESULTS_PER_SEARCH
    match_threshold: int = MATCH_THRESHOLD
    max_employees: int = MAX_EMPLOYEES
    categories: tuple[str, ...] = DECISION_MAKER_CATEGORIES
    batch_size: int = EXPORT_BATCH_SIZE
    campaign_id: str = CAMPAIGN_ID
    skip_known_emails: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.match_threshold <= 100:
            raise ValueError(
                f"match_threshold must be 1 to 100, got {self.match_threshold}"
            )
        if self.batch_size < 1:
            raise ValueError(f"batch_size must be positive, got {self.batch_size}")
        if not self.categories:
            raise ValueError("categories must name at least one kind of decision maker")
