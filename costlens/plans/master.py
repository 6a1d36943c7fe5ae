"""Hospital master data: yearly identity snapshots, current-state master rows,
identifier change history, merge with the provider-of-services file, and
directory views over the merged master.

Per-provider windows (change detection) partition by provider number; a
provider has at most one row per fiscal year, so no window partition grows
with the number of filings or cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.codes import hospital_type, pad_code, state_of_ccn
from costlens.plans.cells import ranked_reports

IDENTIFICATION_SHEET = "S200001"

# Identification cells (line, column) of the hospital's name and address.
IDENTIFICATION_CELLS = {
    "hospital_name": ("00300", "00100"),
    "street": ("00100", "00100"),
    "city": ("00200", "00100"),
    "state": ("00200", "00200"),
    "zip": ("00200", "00300"),
}

# Operating status by the last fiscal year reported.
ACTIVE_SINCE = 2023
POSSIBLY_CLOSED_SINCE = 2021


def report_identification(report_texts: DataFrame) -> DataFrame:
    """Hospital name and address of each report from the identification worksheet."""
    t = report_texts.filter(F.col("worksheet") == IDENTIFICATION_SHEET).select(
        "report_id",
        pad_code("line_code").alias("line_code"),
        pad_code("col_code").alias("col_code"),
        F.nullif(F.trim(F.col("item_text")), F.lit("")).alias("text"),
    )
    aggs = [
        F.min(F.when((F.col("line_code") == line) & (F.col("col_code") == col), F.col("text"))).alias(name)
        for name, (line, col) in IDENTIFICATION_CELLS.items()
    ]
    return t.groupBy("report_id").agg(*aggs)


def annual_snapshot(cost_reports: DataFrame) -> DataFrame:
    """Identity of each hospital per fiscal year, taken from its governing report."""
    return ranked_reports(cost_reports).filter(F.col("filing_rank") == 1).select(
        "provider_ccn", "fiscal_year", "npi", "control_type", "report_status",
        "geographic_code", "fy_begin_date", "fy_end_date",
    )


def operating_status(last_year) -> F.Column:
    y = F.col(last_year) if isinstance(last_year, str) else last_year
    return (
        F.when(y >= ACTIVE_SINCE, "Active")
        .when(y >= POSSIBLY_CLOSED_SINCE, "Possibly Closed")
        .otherwise("Likely Closed")
    )


def hospital_master(snapshot: DataFrame) -> DataFrame:
    """Current-state row per hospital: attributes of its last year (nulls kept), span and status."""
    m = snapshot.groupBy("provider_ccn").agg(
        F.max_by("npi", "fiscal_year").alias("npi"),
        F.max_by("control_type", "fiscal_year").alias("control_type"),
        F.max_by("report_status", "fiscal_year").alias("last_report_status"),
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
        F.count_distinct("fiscal_year").alias("years_reported"),
    )
    return m.select(
        "provider_ccn",
        state_of_ccn("provider_ccn").alias("state_code"),
        hospital_type("provider_ccn").alias("hospital_type"),
        "npi", "control_type", "last_report_status", "first_year", "last_year", "years_reported",
        operating_status("last_year").alias("status"),
        (F.col("years_reported") < F.col("last_year") - F.col("first_year") + 1).alias("has_gaps"),
    )


def detect_changes(
    df: DataFrame,
    key: str,
    order: str,
    value: F.Column,
    shown: F.Column | None = None,
    compare: F.Column | None = None,
) -> DataFrame:
    """Rows where a value differs from the previous non-null value of the same key.

    Null values are skipped; the first non-null value emits nothing. Returns
    key, order, old and new (``shown`` form), compared by ``compare``.
    """
    shown = value if shown is None else shown
    compare = value if compare is None else compare
    w = Window.partitionBy(key).orderBy(order)
    base = df.select(key, order, shown.alias("__shown"), compare.alias("__cmp")).filter(F.col("__cmp").isNotNull())
    lagged = base.select(
        key, order, "__shown", "__cmp",
        F.lag("__shown").over(w).alias("__old"),
        F.lag("__cmp").over(w).alias("__old_cmp"),
    )
    return lagged.filter(F.col("__old_cmp").isNotNull() & (F.col("__old_cmp") != F.col("__cmp"))).select(
        key, order, F.col("__old").alias("old_value"), F.col("__shown").alias("new_value")
    )


def identifier_history(snapshot: DataFrame) -> DataFrame:
    """Change log of NPI and control type per hospital across fiscal years."""
    parts = []
    for attr, kind in [("npi", "NPI"), ("control_type", "CONTROL_TYPE")]:
        ch = detect_changes(snapshot, "provider_ccn", "fiscal_year", F.col(attr).cast("string"))
        parts.append(ch.select("provider_ccn", "fiscal_year", F.lit(kind).alias("change_type"),
                               "old_value", "new_value"))
    return parts[0].unionByName(parts[1])


def _name_key(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(F.trim(c), "\\s+", " "))


def name_changes(latest_report: DataFrame, identification: DataFrame) -> DataFrame:
    """Name changes of governing reports across fiscal years, ignoring case and spacing."""
    names = latest_report.select("provider_ccn", "fiscal_year", "report_id").join(
        identification.select("report_id", "hospital_name"), "report_id", "left"
    )
    ch = detect_changes(
        names, "provider_ccn", "fiscal_year",
        F.col("hospital_name"), shown=F.trim(F.col("hospital_name")), compare=_name_key(F.col("hospital_name")),
    )
    return ch.select("provider_ccn", "fiscal_year",
                     F.col("old_value").alias("old_name"), F.col("new_value").alias("new_name"))


def changes_summary(history: DataFrame) -> DataFrame:
    """Per hospital with changes: how many, of which kind, and first and last change year."""
    return history.groupBy("provider_ccn").agg(
        F.count_distinct("fiscal_year", "change_type").alias("changes"),
        F.count_distinct(F.when(F.col("change_type") == "NPI", F.col("fiscal_year"))).alias("npi_changes"),
        F.count_distinct(F.when(F.col("change_type") == "CONTROL_TYPE", F.col("fiscal_year"))).alias("control_changes"),
        F.min("fiscal_year").alias("first_change_year"),
        F.max("fiscal_year").alias("last_change_year"),
    )


MERGED_COLUMNS = [
    "provider_ccn", "hospital_type", "status", "hospital_name", "street", "city",
    "state_abbrev", "zip", "beds", "certification_date", "data_source",
]

# Provider-file columns carried into the directory, as (file column, directory column).
FILE_FIELDS = [
    ("fac_name", "hospital_name"),
    ("st_adr", "street"),
    ("city_name", "city"),
    ("state_cd", "state_abbrev"),
    ("zip_cd", "zip"),
    ("crtfd_bed_cnt", "beds"),
    ("orgnl_prtcptn_dt", "certification_date"),
]


def hospital_file_rows(provider_file: DataFrame) -> DataFrame:
    """Hospital rows of the provider file (category '01'), one per trimmed number."""
    f = provider_file.filter(F.col("prvdr_ctgry_cd") == "01").withColumn(
        "provider_ccn", F.trim(F.col("prvdr_num")))
    w = Window.partitionBy("provider_ccn").orderBy(F.col("prvdr_num").asc())
    return f.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def merge_provider_file(master: DataFrame, provider_file: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert provider-file hospitals into the master directory.

    Matched numbers take the file's name, address, beds and certification
    date (a null in the file keeps the old value) and are tagged
    'HCRIS+POS'; master-only rows are 'HCRIS'; file-only hospitals are
    inserted as 'POS' with a type from their number and a status from the
    termination date. ``existing`` is a directory from an earlier merge
    whose values are kept where the file has none; merging the same file
    again changes nothing.
    """
    file_rows = hospital_file_rows(provider_file)
    fcols = []
    for src, dst in FILE_FIELDS:
        c = F.col(src) if dst == "beds" else F.trim(F.col(src))
        fcols.append(c.alias(f"f_{dst}"))
    f = file_rows.select(
        "provider_ccn", *fcols,
        hospital_type("provider_ccn").alias("f_type"),
        F.when(F.col("trmntn_exprtn_dt").isNull(), "Active").otherwise("Terminated").alias("f_status"),
    ).withColumn("in_file", F.lit(True))
    m = master.select("provider_ccn", "hospital_type", "status").withColumn("in_master", F.lit(True))
    j = m.join(f, "provider_ccn", "full")
    if existing is not None:
        old = existing.select("provider_ccn", *[F.col(dst).alias(f"o_{dst}") for _, dst in FILE_FIELDS])
        j = j.join(old, "provider_ccn", "left")
    else:
        j = j.select("*", *[F.lit(None).alias(f"o_{dst}") for _, dst in FILE_FIELDS])
    in_m, in_f = F.col("in_master").isNotNull(), F.col("in_file").isNotNull()
    out = [F.col("provider_ccn")]
    out.append(F.when(in_m, F.col("hospital_type")).otherwise(F.col("f_type")).alias("hospital_type"))
    out.append(F.when(in_m, F.col("status")).otherwise(F.col("f_status")).alias("status"))
    for _, dst in FILE_FIELDS:
        out.append(F.when(in_f, F.coalesce(F.col(f"f_{dst}"), F.col(f"o_{dst}")))
                   .otherwise(F.col(f"o_{dst}")).alias(dst))
    out.append(
        F.when(in_m & in_f, "HCRIS+POS").when(in_m, "HCRIS").otherwise("POS").alias("data_source")
    )
    return j.select(*out).select(*MERGED_COLUMNS)


# Completeness weights of the merged master row: base score plus points per filled field.
QUALITY_BASE = 50
QUALITY_WEIGHTS = {
    "npi": 5, "hospital_name": 15, "street": 5, "city": 5, "state_abbrev": 5, "zip": 5,
    "hospital_type": 5, "control_type": 3, "certification_date": 2, "beds": 2,
}


def quality_band(score) -> F.Column:
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s >= 80, "Excellent (80-100)")
        .when(s >= 60, "Good (60-79)")
        .when(s >= 40, "Fair (40-59)")
        .otherwise("Poor (<40)")
    )


def master_quality_score(merged: DataFrame, master: DataFrame) -> DataFrame:
    """Completeness score of each merged master row and its band."""
    j = merged.join(master.select("provider_ccn", "npi", "control_type"), "provider_ccn", "left")
    score = F.lit(QUALITY_BASE)
    for col, w in QUALITY_WEIGHTS.items():
        filled = F.col(col).isNotNull()
        if col == "hospital_type":
            filled = filled & (F.col(col) != "Unknown")
        score = score + F.when(filled, w).otherwise(0)
    return j.select("provider_ccn", score.cast("int").alias("score")).withColumn("band", quality_band("score"))


def quality_score_bands(scores: DataFrame) -> DataFrame:
    """Number of hospitals and mean score per quality band."""
    return scores.groupBy("band").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.round(F.avg("score"), 1).alias("avg_score"),
    )


def provider_coverage(cost_reports: DataFrame, provider_file: DataFrame) -> DataFrame:
    """Provider numbers in the cost reports, the provider file, or both."""
    from costlens.functions.codes import normalize_ccn

    a = cost_reports.select(normalize_ccn("provider_ccn").alias("provider_ccn")).distinct() \
        .withColumn("in_reports", F.lit(True))
    b = provider_file.select(F.trim(F.col("prvdr_num")).alias("provider_ccn")).distinct() \
        .withColumn("in_file", F.lit(True))
    j = a.join(b, "provider_ccn", "full")
    r, f = F.coalesce(F.col("in_reports"), F.lit(False)), F.coalesce(F.col("in_file"), F.lit(False))
    return j.select(
        "provider_ccn", r.alias("in_reports"), f.alias("in_file"),
        F.when(r & f, "both").when(r, "reports_only").otherwise("file_only").alias("side"),
    )


def search_directory(
    merged: DataFrame,
    master: DataFrame,
    states: Sequence[str] | None = ("05", "10"),
    types: Sequence[str] | None = (),
    statuses: Sequence[str] | None = (),
    text: str | None = "medical",
) -> DataFrame:
    """Directory rows passing every given filter; empty lists and null text do not filter."""
    j = merged.join(master.select("provider_ccn", "npi"), "provider_ccn", "left")
    cond = F.lit(True)
    if states:
        cond = cond & F.substring("provider_ccn", 1, 2).isin(list(states))
    if types:
        cond = cond & F.col("hospital_type").isin(list(types))
    if statuses:
        cond = cond & F.col("status").isin(list(statuses))
    if text is not None:
        needle = text.lower()
        hit = None
        for c in ["hospital_name", "city", "provider_ccn"]:
            part = F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
            hit = part if hit is None else hit | part
        hit = hit | F.coalesce(F.col("npi").cast("string").contains(needle), F.lit(False))
        cond = cond & hit
    return j.filter(cond).select("provider_ccn", "hospital_name", "city", "hospital_type", "status")


def directory_summary(merged: DataFrame) -> DataFrame:
    """Headline counts of the merged directory in one aggregate."""
    return merged.agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.count(F.when(F.col("status") == "Active", 1)).alias("active"),
        F.count(F.when(F.col("status") != "Active", 1)).alias("closed"),
        F.count("beds").alias("with_beds"),
        F.sum("beds").cast("bigint").alias("total_beds"),
        F.count_distinct(F.substring("provider_ccn", 1, 2)).alias("states"),
        F.count_distinct("hospital_type").alias("types"),
        F.count(F.when(F.col("data_source").contains("HCRIS"), 1)).alias("from_reports"),
        F.count(F.when(F.col("data_source") == "POS", 1)).alias("file_only"),
    )


def hospitals_by_status(master: DataFrame) -> DataFrame:
    """Number of master hospitals per status, type and state."""
    return master.groupBy("status", "hospital_type", "state_code").agg(F.count(F.lit(1)).alias("hospitals"))


def export_master(master: DataFrame, folder: str) -> None:
    """CSV exports of the master table and of active hospitals, ordered by provider number."""
    from costlens.sinks.parquet import write_csv

    write_csv(master, f"{folder}/hospital_master", ["provider_ccn"])
    write_csv(master.filter(F.col("status") == "Active"), f"{folder}/active_hospitals", ["provider_ccn"])


def master_completeness(master: DataFrame) -> DataFrame:
    """Score of the identity fields each master row has before the provider file adds name, address and beds."""
    known = {"npi": F.col("npi").isNotNull(), "control_type": F.col("control_type").isNotNull(),
             "state_code": F.col("state_code").isNotNull(), "hospital_type": F.col("hospital_type") != "Unknown"}
    points = {"npi": 15, "control_type": 10, "state_code": 10, "hospital_type": 10}
    return master.select("provider_ccn", (sum((F.when(known[c], p).otherwise(0) for c, p in points.items()), F.lit(100)) / 2).alias("score"))


ADDRESS = ["street", "city", "state", "zip"]


def address_history(latest_report: DataFrame, identification: DataFrame) -> DataFrame:
    """Periods in which each hospital kept one address, from the identification of its governing reports.

    Addresses are equal when they agree but for case and white space. Years
    without an address neither end nor start a period.
    """
    years = Window.partitionBy("provider_ccn").orderBy("fiscal_year")
    plain = F.array(*[F.lower(F.trim(F.regexp_replace(c, r"\s+", " "))) for c in ADDRESS])
    known = latest_report.join(identification, "report_id").filter(F.coalesce(*ADDRESS).isNotNull()).select(
        "provider_ccn", "fiscal_year", *ADDRESS, plain.alias("plain"))
    moved = known.withColumn("moved", (~F.col("plain").eqNullSafe(F.lag("plain").over(years))).cast("int"))
    periods = moved.withColumn("period", F.sum("moved").over(years)).groupBy("provider_ccn", "period").agg(
        F.min("fiscal_year").alias("from_year"), F.max("fiscal_year").alias("to_year"), F.min_by(F.struct(*ADDRESS), "fiscal_year").alias("a"))
    last = F.max("period").over(Window.partitionBy("provider_ccn"))
    return periods.select("provider_ccn", "from_year", "to_year", "a.*", (F.col("period") == last).alias("is_current"))
