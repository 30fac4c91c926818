"""Feed-file loads: delimited landing lines into staging tables, with audit.

Four families of files land under ``/landing/<family>/``; each loads by
position into its target with the target's own schema.  A load parses the
lines once, stages the parsed rows (so good rows, bad rows and counts all come
from one parse, and generated defaults such as fresh GUIDs are fixed), then
replaces the target, writes the bad lines to the quarantine folder of the run
and flow, and appends a start and an end event per file to the run log.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.times import ntz
from loadwright.operators import audit, conform, drift
from loadwright.operators.conform import FeedFormat
from loadwright.operators.currency import monthly_amounts
from loadwright.operators.sinks import TableStore, check_single_writer, truncate_load
from loadwright.session import warehouse_dir
from loadwright.sources.delimited import file_records
from loadwright.sources.tables import SourceTables

LOG_COLUMNS = ["log_id", "queue_id", "process_step", "process_date", "status_id",
               "rows_affected", "description"]


@dataclass(frozen=True)
class Family:
    name: str
    target: str
    fmt: FeedFormat

    @property
    def folder(self) -> str:
        return f"/landing/{self.name}/"


# The four feed families, their targets and file layouts.
FAMILIES = {
    "journal": Family("journal", "stg.JournalLine",
                      FeedFormat(",", header=True, renames={"line_no": "line_number"})),
    "fxrate": Family("fxrate", "stg.FxRate", FeedFormat(";", header=False)),
    "acccat": Family("acccat", "stg.AccountCategory", FeedFormat(",", header=True)),
    "costctr": Family("costctr", "stg.CostCentre", FeedFormat("\t", header=True)),
}


@dataclass
class FeedRun:
    """One run of feed loads: where to read, where to write, and the run's identity."""

    spark: SparkSession
    root: str
    warehouse: str | None = None
    run_id: int = 1
    load_time: dt.datetime | None = None

    def __post_init__(self):
        self._schemas: dict[str, list] = {}
        self.tables = SourceTables(self.spark, self.root)
        self.store = TableStore(self.spark, warehouse_dir(self.spark, self.root, self.warehouse))
        if self.load_time is None:
            self.load_time = dt.datetime.now().replace(microsecond=0)

    def lines(self, family: Family, file_like: str | None = None) -> DataFrame:
        """The family's landing lines, one row per (file, line number).

        Rows repeating a file and line number are copies of one physical line
        and load once.
        """
        lines = self.tables("landing_lines")
        if file_like is not None:
            lines = lines.where(F.col("file_name").like(file_like))
        else:
            lines = lines.where(F.col("file_name").startswith(family.folder))
        return lines.dropDuplicates(["file_name", "line_no"])

    def files(self, family: Family) -> DataFrame:
        """The ``file_name`` of every landing line of the family, copies included."""
        return self.tables("landing_lines").select("file_name").where(
            F.col("file_name").startswith(family.folder))

    def parse(self, family: Family, lines: DataFrame | None = None,
              fmt: FeedFormat | None = None) -> DataFrame:
        """The family's lines parsed once and written, ready to split and count.

        Filtering the parse plan directly would let the optimizer push the
        filter into the parse and repeat its expressions, and would recompute
        generated defaults; the written rows are filtered instead.
        """
        return self.store.staged(self.parse_plan(family, lines, fmt), f"parsed-{family.name}")

    def parse_plan(self, family: Family, lines: DataFrame | None = None,
                   fmt: FeedFormat | None = None) -> DataFrame:
        """The lazy parse of the family's lines (see :meth:`parse`)."""
        lines = self.lines(family) if lines is None else lines
        return conform.parse_lines(lines, self.schema(family.target), fmt or family.fmt,
                                   ntz(self.load_time))

    def schema(self, target: str) -> list:
        """The target's column catalog, read once per run."""
        if target not in self._schemas:
            self._schemas[target] = conform.target_schema(self.tables("target_columns"), target)
        return self._schemas[target]

    def parse_staged(self, family: Family, lines: DataFrame | None = None) -> DataFrame:
        return self.parse(family, lines)

    def quarantine(self, family: Family, bad: DataFrame, batch: int | None = None) -> None:
        """Write bad lines of this run and flow, tab-separated with no header.

        A streaming load passes its micro-batch id, so each batch has its own
        folder and a replayed batch rewrites only its own lines.
        """
        path = f"{self.store.root}/quarantine/run={self.run_id}/flow={family.name}"
        if batch is not None:
            path += f"/batch={batch}"
        bad.write.mode("overwrite").csv(path, sep="\t", header=False)

    def log_above(self) -> DataFrame:
        """The highest log id in the source log and the engine's own log."""
        ids = self.tables("run_log").select("log_id")
        if self.store.exists("run_log"):
            ids = ids.unionByName(self.store.read("run_log").select("log_id"))
        return ids.select(F.coalesce(F.max("log_id"), F.lit(0)).alias("m"))

    @staticmethod
    def tasks(family: Family, counts: DataFrame) -> DataFrame:
        """One task per file: ``Load_<family>_<file name>`` with its counts and verdict."""
        step = audit.task_name(F.lit(f"Load_{family.name}_"),
                               F.regexp_extract("file_name", r"([^/]*)$", 1))
        return counts.select(step.alias("process_step"), "source_rows", "good_rows",
                             "status_id")

    def events_for(self, tasks: DataFrame) -> DataFrame:
        """Start and end events of ``tasks``, with ids above everything logged so far."""
        return audit.audit_events(tasks, self.run_id, self.log_above().scalar(),
                                  ntz(self.load_time))

    def events(self, family: Family, counts: DataFrame) -> DataFrame:
        return self.events_for(self.tasks(family, counts))

    def append_events(self, events: DataFrame) -> DataFrame:
        """Append a load's events to the run log and mark the run: Failed (4) if any task of it failed.

        The ``run_status`` table holds one status per run; a run that failed stays Failed, whatever
        it loads later.
        """
        log = self.store.append("run_log", events.select(*LOG_COLUMNS))
        failed = F.coalesce(F.bool_or(F.col("status_id") == 4), F.lit(False))
        if self.store.exists("run_status"):
            before = self.store.read("run_status", "queue_id long, status_id smallint").where(
                (F.col("queue_id") == self.run_id) & (F.col("status_id") == 4))
            failed |= F.lit(not before.isEmpty())
        (events.agg(F.when(failed, 4).otherwise(2).cast("smallint").alias("status_id"))
         .withColumn("queue_id", F.lit(self.run_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("queue_id").parquet(self.store.path("run_status")))
        return log

    def load(self, family: Family, lines: DataFrame | None = None,
             append_log: bool = True, abort_on_bad_rows: bool = False,
             files: DataFrame | None = None) -> dict[str, DataFrame]:
        """Truncate-and-load one family; returns target, bad rows and file counts.

        ``files`` names the files of ``lines`` where that is cheaper than reading the lines.

        With ``append_log`` false no events are written, so a set of concurrent
        loads can log all its files at once (one writer for the log table).
        With ``abort_on_bad_rows`` a load that has any bad line stops before the
        target is touched; by default good rows load and the file is Failed.
        """
        if files is None:
            files = self.files(family) if lines is None else lines
        parsed = self.parse_staged(family, lines)
        if abort_on_bad_rows:
            bad_count = parsed.where(F.col("reason").isNotNull()).count()
            if bad_count:
                raise ValueError(f"{bad_count} bad lines for {family.target}; target left as is")
        # The parsed rows are written already, so the target can be replaced from them directly.
        target = self.store.overwrite(family.target, conform.good_rows(parsed), stage=False)
        bad = conform.bad_rows(parsed, family.target)
        self.quarantine(family, bad)
        counts = self.store.staged(audit.file_counts(files, parsed, family.target),
                                   f"counts-{family.name}")
        if append_log:
            self.append_events(self.events(family, counts))
        return {"target": target, "bad": bad, "counts": counts}

    def each_family(self, work, families=None, parallel: bool = True) -> list:
        """Run ``work(family)`` for each family, concurrently when ``parallel``.

        The families write different targets, so their Spark jobs can share the
        cluster at once; results come back in family order.
        """
        fams = list(families or FAMILIES.values())
        if not parallel or len(fams) < 2:
            return [work(f) for f in fams]
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=len(fams)) as pool:
            return list(pool.map(work, fams))


def _load(spark: SparkSession, root: str, family: str, warehouse: str | None = None,
          run_id: int = 1, load_time: dt.datetime | None = None) -> DataFrame:
    run = FeedRun(spark, root, warehouse, run_id, load_time)
    return run.load(FAMILIES[family])["target"]


def journal_feed_load(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Load every journal file into stg.JournalLine; returns the loaded rows."""
    return _load(spark, root, "journal", **kw)


def fxrate_feed_load(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Load every exchange-rate file (no header) into stg.FxRate."""
    return _load(spark, root, "fxrate", **kw)


def account_category_feed_load(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Load every account-category file into stg.AccountCategory."""
    return _load(spark, root, "acccat", **kw)


def cost_centre_feed_load(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Load every tab-delimited cost-centre file into stg.CostCentre."""
    return _load(spark, root, "costctr", **kw)


# Journal files as received: records may span lines, so they are cut from the decoded text.
JOURNAL_FILES = Family("journal-files", "stg.JournalLine",
                       FeedFormat(",", header=True, renames={"line_no": "line_number"},
                                  whole_records=True))


def journal_file_load(spark: SparkSession, root: str, warehouse: str | None = None,
                      run_id: int = 1, load_time: dt.datetime | None = None,
                      folder: str = "/inbox/journal/") -> DataFrame:
    """Load whole journal files, each in its own encoding, into stg.JournalLine.

    Quoted fields may hold delimiters and line ends.  A file that does not
    decode is set aside as one malformed record numbered 0.
    """
    run = FeedRun(spark, root, warehouse, run_id, load_time)
    files = run.tables("landing_files").where(F.col("file_name").startswith(folder))
    target = run.load(JOURNAL_FILES, file_records(files), files=files)["target"]
    return target.withColumnRenamed("line_no", "record_no")


MART = "rpt.JournalMonth"


def journal_mart_load(spark: SparkSession, root: str, warehouse: str | None = None,
                      run_id: int = 1, load_time: dt.datetime | None = None) -> DataFrame:
    """Load the mart of journal amounts in euro per main account and month.

    The mart's contents are replaced, and the load is logged with the number of
    journal lines it read and of mart rows it wrote.
    """
    run = FeedRun(spark, root, warehouse, run_id, load_time)
    journal, rates = [conform.good_rows(parsed) for parsed in
                      run.each_family(run.parse, [FAMILIES["journal"], FAMILIES["fxrate"]])]
    mart = truncate_load(run.store, MART, monthly_amounts(journal, rates))
    task = mart.agg(F.lit(f"Load_{MART}").alias("process_step"),
                    F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("source_rows"),
                    F.count(F.lit(1)).alias("good_rows"), F.lit(2).cast("smallint").alias("status_id"))
    run.append_events(run.store.staged(run.events_for(task), "mart-events"))
    return mart


def feed_quarantine(spark: SparkSession, root: str, warehouse: str | None = None,
                    run_id: int = 1) -> DataFrame:
    """Every bad line of the four families with its reason and first failing column."""
    run = FeedRun(spark, root, warehouse, run_id)

    def one(fam: Family) -> DataFrame:
        bad = conform.bad_rows(run.parse_staged(fam), fam.target)
        run.quarantine(fam, bad)
        return bad

    return _union(run.each_family(one))


def feed_file_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Expected, good and bad rows and the verdict of every feed file."""
    run = FeedRun(spark, root, warehouse)
    return _union(run.each_family(
        lambda fam: audit.file_counts(run.files(fam), run.parse(fam), fam.target)))


def feed_audit_events(spark: SparkSession, root: str, warehouse: str | None = None,
                      run_id: int = 1) -> DataFrame:
    """Start and end events of every feed file for one run, appended to the run log."""
    run = FeedRun(spark, root, warehouse, run_id)

    def one(fam: Family) -> DataFrame:
        counts = audit.file_counts(run.files(fam), run.parse(fam), fam.target)
        step = audit.task_name(F.lit(f"Load_{fam.name}_"),
                               F.regexp_extract("file_name", r"([^/]*)$", 1))
        return counts.select(step.alias("process_step"), "source_rows", "good_rows",
                             "status_id")

    out = _union(run.each_family(one))
    above = run.log_above().scalar()
    events = run.store.staged(audit.audit_events(out, run_id, above, ntz(run.load_time)),
                              "feed-events")
    run.append_events(events)
    return events.select("queue_id", "process_step", "status_id", "rows_affected",
                         "description", "log_id", "process_date")


def feed_load_set(spark: SparkSession, root: str, warehouse: str | None = None,
                  run_id: int = 1, parallel: bool = True) -> DataFrame:
    """Load all four families as one set; one summary row per source/target pair."""
    run = FeedRun(spark, root, warehouse, run_id)
    check_single_writer([f.target for f in FAMILIES.values()])

    loads = {}

    def one(fam: Family) -> DataFrame:
        loads[fam.name] = run.load(fam, append_log=False)
        counts = loads[fam.name]["counts"]
        return counts.agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("good_rows"), F.lit(0)).cast("long").alias("good_rows"),
            F.coalesce(F.sum("bad_rows"), F.lit(0)).cast("long").alias("bad_rows"),
        ).select(F.lit(fam.name).alias("family"), F.lit(fam.target).alias("target_table"),
                 "files", "good_rows", "bad_rows",
                 audit.load_verdict(F.col("bad_rows")).alias("status_id"))

    summary = run.store.staged(_union(run.each_family(one, parallel=parallel)), "load-set")
    tasks = _union([run.tasks(f, loads[f.name]["counts"]) for f in FAMILIES.values()])
    run.append_events(run.store.staged(run.events_for(tasks), "load-set-events"))
    return summary


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def resolve_template(template: str, variables: dict[str, str]) -> str:
    """Replace ``@[name]`` markers with variable values when the load runs."""
    out = template
    for k, v in variables.items():
        out = out.replace(f"@[{k}]", v)
    if "@[" in out:
        raise ValueError(f"unresolved variable in {template}")
    return out


def templated_path_load(spark: SparkSession, root: str,
                        template: str = "/landing/fxrate/fxrate_@[period]*",
                        period: str = "202203", warehouse: str | None = None) -> DataFrame:
    """Load the exchange-rate files of one period, chosen by a file-name template."""
    run = FeedRun(spark, root, warehouse)
    pattern = resolve_template(template, {"period": period})
    like = pattern.replace("%", "\\%").replace("_", "\\_").replace("*", "%").replace("?", "_")
    fam = FAMILIES["fxrate"]
    # The literal start of the pattern reaches the scan; the whole pattern decides.
    prefix = re.split(r"[*?]", pattern, maxsplit=1)[0]
    lines = run.lines(fam, file_like=like).where(F.col("file_name").startswith(prefix))
    return conform.good_rows(run.parse(fam, lines))


def first_errors(spark: SparkSession, root: str) -> DataFrame:
    """The first error of each run and task, message cleaned as the log keeps it."""
    return audit.first_errors(SourceTables(spark, root)("task_errors"))


def error_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Task errors grouped by message, numbers and quoted names aside."""
    return audit.error_patterns(SourceTables(spark, root)("task_errors"))


# The explicit mapping of cost-centre rows: renames, new types and widths.
COST_CENTRE_MAPPING = [
    conform.ColumnMapping("cost_centre_id", "cost_centre_id"),
    conform.ColumnMapping("code", "centre_code", "string", 6, allow_truncate=True),
    conform.ColumnMapping("name", "centre_name", "string", 40, allow_truncate=False),
    conform.ColumnMapping("budget", "budget_amount", "decimal(12,2)"),
]


def explicit_column_mapping(spark: SparkSession, root: str, warehouse: str | None = None,
                            mappings: list | None = None) -> DataFrame:
    """Cost-centre lines through an explicit per-column mapping; misfits set aside."""
    run = FeedRun(spark, root, warehouse)
    good = conform.good_rows(run.parse_staged(FAMILIES["costctr"]))
    mapped, aside = conform.apply_mapping(good, mappings or COST_CENTRE_MAPPING,
                                          keep=["file_name", "line_no"])
    run.store.overwrite("stg.CostCentreMapped_rejects", aside)
    return mapped


def category_hierarchy(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Root ancestor and depth of each account category, cycles flagged."""
    from loadwright.operators.hierarchy import resolve_roots

    run = FeedRun(spark, root, warehouse)
    good = conform.good_rows(run.parse(FAMILIES["acccat"]))
    first = good.groupBy("category_id").agg(
        F.min(F.struct("file_name", "line_no", "parent_id")).alias("r")).select(
        "category_id", F.col("r.parent_id").alias("parent_id"))
    resolved = resolve_roots(run.store.staged(first, "categories"), "category_id", "parent_id")
    return resolved.select(
        F.col("id").alias("category_id"), F.col("parent").alias("parent_id"),
        F.col("root_id").cast("int"), "depth", "in_cycle")


BUDGET_REGION_SQL = """
SELECT region FROM cost_centres
WHERE region IS NOT NULL
ORDER BY cost_centre_id, file_name, line_no
LIMIT 1
"""

BUDGET_UPLIFT_SQL = """
SELECT file_name, line_no, region,
       CASE WHEN region = :v_region THEN budget + :uplift ELSE budget END AS budget,
       (region = :v_region AND budget IS NOT NULL) AS updated
FROM cost_centres
"""


def cost_centre_budget_uplift(spark: SparkSession, root: str, warehouse: str | None = None,
                              uplift: int = 10000) -> DataFrame:
    """Bind a region from a one-row query, then raise that region's budgets.

    The region is bound to a typed variable (a query parameter, never spliced
    into the text); no row from the binding query is an error.  Every other
    row is unchanged and a NULL budget stays NULL.  The target is rewritten.
    """
    from loadwright.operators.sql import bind_from_query

    run = FeedRun(spark, root, warehouse)
    rows = run.load(FAMILIES["costctr"])["target"]
    rows.createOrReplaceTempView("cost_centres")
    v = bind_from_query(spark, BUDGET_REGION_SQL, {"v_region": "string"})
    updated = spark.sql(BUDGET_UPLIFT_SQL, args={**v, "uplift": uplift}).select(
        "file_name", "line_no", "region", F.col("budget").cast("decimal(19,4)"),
        F.coalesce("updated", F.lit(False)).alias("updated"))
    staged = run.store.staged(updated, "budget-uplift")
    new_target = rows.drop("budget").join(
        staged.select("file_name", "line_no", "budget"), ["file_name", "line_no"], "inner"
    ).select(*rows.columns)
    run.store.overwrite(FAMILIES["costctr"].target, new_target)
    return staged


def reload_period(run: FeedRun, family: Family, lines: DataFrame, delete_when) -> DataFrame:
    """Delete matching rows from the family's target and load ``lines`` again.

    The new rows are parsed and staged before the target is touched.  The
    delete is logged as its own task, with the number of rows it removed.
    """
    from loadwright.operators.sinks import delete_load

    parsed = run.parse_staged(family, lines)
    new_rows = conform.good_rows(parsed)
    current = run.store.read(family.target)
    removed = current.where(F.coalesce(delete_when, F.lit(False))).count()
    target = delete_load(run.store, family.target, new_rows, delete_when)
    run.quarantine(family, conform.bad_rows(parsed, family.target))
    delete_task = run.spark.createDataFrame(
        [(f"Delete_{family.target}", 0, removed, 2)],
        "process_step string, source_rows long, good_rows long, status_id smallint")
    above = run.log_above().scalar()
    run.append_events(audit.audit_events(delete_task, run.run_id, above, ntz(run.load_time)))
    counts = run.store.staged(audit.file_counts(lines, parsed, family.target), "reload-counts")
    run.append_events(run.events(family, counts))
    return target


def copy_table(run: FeedRun, source: DataFrame, target: str,
               task: str | None = None) -> DataFrame:
    """Truncate-and-load ``target`` from ``source``, mapping columns by name.

    The source row count is recorded before loading; Started and Finished
    events carry the expected and loaded counts.  Returns the target's rows
    with the source's column names.
    """
    from loadwright.operators.sinks import map_by_name

    expected = source.count()
    target_cols = run.store.read(target).columns
    loaded = truncate_load(run.store, target, map_by_name(source, target_cols))
    done = loaded.count()
    task_df = run.spark.createDataFrame(
        [(task or f"Copy_{target}", expected, done, 2)],
        "process_step string, source_rows long, good_rows long, status_id smallint")
    above = run.log_above().scalar()
    run.append_events(audit.audit_events(task_df, run.run_id, above, ntz(run.load_time)))
    lookup = {c.lower(): c for c in loaded.columns}
    return loaded.select(*[F.col(f"`{lookup[c.lower()]}`").alias(c) for c in source.columns])


def audit_feed_files(run: FeedRun, target: str = "dbo.LoadAudit") -> DataFrame:
    """Append one load-audit row per feed file; the target issues the identity."""
    from loadwright.operators.changes import identity_append

    counts = _union(run.each_family(
        lambda fam: audit.file_counts(run.files(fam), run.parse(fam), fam.target)))
    rows = counts.select("file_name", F.col("target_table").alias("table_name"),
                         F.col("good_rows").alias("rows_loaded"),
                         ntz(run.load_time).alias("loaded_at"))
    staged = run.store.staged(rows, "audit-rows")
    appended = identity_append(run.store, target, staged.drop("file_name"), "audit_id")
    return appended


def quarantine_summary(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bad lines per target, reason and first failing column, for triaging feeds.

    ``bad_lines`` and ``files`` count the lines and files with that failure;
    ``share`` is the fraction of the target's data lines it accounts for.
    """
    run = FeedRun(spark, root, warehouse)

    def one(fam: Family) -> DataFrame:
        parsed = run.parse_staged(fam)
        total = parsed.select(F.count(F.lit(1))).scalar()
        bad = parsed.where(F.col("reason").isNotNull()).groupBy("reason", "column_name").agg(
            F.count(F.lit(1)).alias("bad_lines"),
            F.count_distinct("file_name").alias("files"))
        return bad.select(
            F.lit(fam.target).alias("target_table"), "reason", "column_name", "bad_lines",
            "files", (F.col("bad_lines") / total).cast("double").alias("share"))

    return _union(run.each_family(one))


def feed_value_drift(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Compare each journal file's values with those of the file before it.

    A file that has no summary in the warehouse yet is read and summarised; files known by name are not
    read again.
    """
    run = FeedRun(spark, root, warehouse)
    family, table = FAMILIES["journal"], "stg.JournalLine_summary"
    lines = run.lines(family)
    if run.store.exists(table):
        lines = lines.join(run.store.read(table).select("file_name"), "file_name", "left_anti").select(*lines.columns)
    summaries = drift.file_summaries(conform.good_rows(run.parse(family, lines)))
    return drift.compare_files(run.store.append(table, summaries))
