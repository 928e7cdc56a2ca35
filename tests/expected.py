"""Expected results, computed by DuckDB from the library's brute-force SQL."""

from pathlib import Path

import duckdb

from leadmill.queries import sql
from tests.support import INPUT_TABLES, RUN_TIME

_SQL_RUN_TIME = "2025-06-09 00:00:00+00"


class SqlOracle:
    """An in-memory DuckDB copy of a folder's tables, for evaluating queries and simulating pipeline runs."""

    def __init__(self, folder):
        self._db = duckdb.connect()
        self._db.execute("SET timezone = 'UTC'")
        self._run_time = RUN_TIME
        self._computed = set()
        for table in INPUT_TABLES:
            path = Path(folder) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self._db.execute(
                f"CREATE TABLE {table.name} AS FROM read_parquet('{files}')"
            )

    def table(self, query):
        return self._db.sql(query).to_arrow_table()

    def query(self, name):
        self.compute(name)
        return self.table(f"FROM {name}")

    def compute(self, *names):
        for name in names:
            for step in (*sql.resolve_dependencies(name), name):
                if step not in self._computed:
                    query = sql.text(step).replace(
                        _SQL_RUN_TIME, self._run_time.isoformat()
                    )
                    self._db.execute(f"CREATE OR REPLACE TABLE {step} AS {query}")
                    self._computed.add(step)

    def replace(self, **queries):
        for table, query in queries.items():
            self._db.execute(f"CREATE OR REPLACE TABLE {table} AS {query}")
        self._computed.clear()

    def run(self, run_time=RUN_TIME):
        """Apply each stage of one pipeline run to the tables and return the number of leads exported."""
        self._run_time = run_time
        self._computed.clear()
        summary = self.query("classification_summary").to_pylist()[0]
        if not summary["after_dedupe"]:
            self._log_run(0, *[None] * 6)
            return 0

        self.compute("company_enrichment", "job_history_append", "contact_mark_synced")
        synced_count = self._count(
            "ack_reconcile JOIN contacts ON id = contact_id AND synced_at IS NULL"
        )
        self.replace(
            companies="FROM company_enrichment",
            jobs="FROM job_history_append",
            contacts="SELECT c.* REPLACE (m.synced_at AS synced_at,"
            " m.external_lead_id AS external_lead_id) FROM contacts c JOIN contact_mark_synced m"
            " ON m.id = c.id",
            export_acks="FROM export_acks LIMIT 0",
        )
        self.compute("contact_discovery", "company_mark_discovered")
        verified_count = self._count(
            "contact_discovery_outcomes WHERE outcome = 'verified'"
        )
        self.replace(
            companies="FROM company_mark_discovered", contacts="FROM contact_discovery"
        )
        counts = (
            summary[name]
            for name in ("scraped", "new_companies", "cached_yes", "cached_no")
        )
        self._log_run(*counts, verified_count, verified_count, synced_count)
        return self.query("export_batching").num_rows

    def run_each_day(self, order="day"):
        """Apply one run per scrape day and return the number of leads exported per day."""
        self.compute("posting_search_filter")
        days = self.table(
            f"SELECT scraped_at::DATE AS day, max(scraped_at) FROM postings GROUP BY day ORDER BY {order}"
        )
        self.replace(wanted="FROM posting_search_filter")
        exported_by_day = {}
        for day, run_time in zip(*days.to_pydict().values()):
            self.replace(postings=f"FROM wanted WHERE scraped_at::DATE = '{day}'")
            exported_by_day[day] = self.run(run_time)
        return exported_by_day

    def _count(self, source):
        return self._db.execute(f"SELECT count(*) FROM {source}").fetchone()[0]

    def _log_run(self, *counters):
        self._db.execute(
            "INSERT INTO runs SELECT coalesce(max(id), 0) + 1, ?, ?, ?, ?, ?, ?, ?, ?, ?, NULL FROM runs",
            [self._run_time, self._run_time, *counters],
        )
