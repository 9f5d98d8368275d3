"""The month-end close: seller, payroll and marina settlements of one month as a single change.

All nine output tables, and the seller shares that keep the totals exact, become visible together. A close
that stops half-way leaves the last one readable, and closing a month again replaces its seller and pay rows
but keeps member summaries and grades as they were issued.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquida.functions.expressions import money, parse_period, stamp_context
from liquida.operators.changes import SHARE_TOTAL
from liquida.plans import marina, payroll, sales
from liquida.session import cut_lineage, run_dir
from liquida.sources.commits import CommittedTables
from liquida.sources.tables import Tables

DEFAULT_PERIOD = "06-2024"

# The stored tables by their public names, with where they are kept and the column that is added up.
CONTROL_TOTALS = {
    "seller_settlement": ("seller_settlement", "total"), "seller_totals": ("totales", SHARE_TOTAL),
    "seller_settlement_errors": ("seller_settlement_errors", None),
    "payroll": ("payroll", "total_haberes"), "payroll_grades": ("payroll_grades", "total_haberes"), "payroll_errors": ("payroll_errors", None),
    "member_report": ("member_report", "total_consumo_agua_luz"), "member_usage_grades": ("member_usage_grades", "total_consumo"),
    "member_report_errors": ("member_report_errors", None),
}


def close_month(t: Tables, root: str, period: str = DEFAULT_PERIOD) -> CommittedTables:
    """Run the three settlements of ``period`` (``MM-YYYY``) and store all they yield below ``root``."""
    tables = CommittedTables(t.spark, root)
    change = tables.change()
    month = parse_period(period).label("MMYYYY")

    settled = cut_lineage(sales.settle(t, month))
    change.replace("seller_settlement", settled.select(sales.SETTLEMENT_COLUMNS), period)
    sales.change_seller_totals(change, settled, period)
    change.replace("seller_settlement_errors", stamp_context(sales.settlement_errors(settled)), period)

    rows = cut_lineage(payroll.pay(t, month))
    paid = change.replace("payroll", payroll.paid(rows), period)
    change.replace("payroll_grades", payroll.grades(paid), period)
    change.replace("payroll_errors", stamp_context(payroll.pay_errors(rows)), period)

    store = marina.ReportStore(t.spark, root)
    store.append(change, marina.report_additions(t, store.load(), period), period)
    change.commit()
    return tables


def control_totals(tables: CommittedTables) -> DataFrame:
    """Rows and amount of every stored table; NULL amounts add nothing, error tables have none."""
    totals = None
    for name, (stored, amount) in CONTROL_TOTALS.items():
        folders = [f"{tables.root}/{folder}" for table, _, folder in tables.listed()[1] if table == stored]
        added = F.lit(None) if amount is None else F.coalesce(F.sum(F.expr(amount)), F.lit(0))
        counted = tables.spark.read.parquet(*folders).agg(F.count(F.lit(1)).alias("filas"), money(added).alias("monto"))
        counted = counted.select(F.lit(name).alias("tabla"), "filas", "monto")
        totals = counted if totals is None else totals.unionByName(counted)
    return totals


def month_close(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Control totals of the tables that a month's close stores."""
    return control_totals(close_month(Tables(spark, data_dir), run_dir(spark, "month_close"), period))


# Independent formulation (DuckDB) at the default month, used by the tests as an oracle.
def _counted(name: str, sql: str, amount: str | None) -> str:
    total = "NULL" if amount is None else f"coalesce(sum({amount}), 0)"
    return f"SELECT '{name}' AS tabla, count(*) AS filas, {total} AS monto FROM ({sql})"


MONTH_CLOSE_SQL = "\nUNION ALL\n".join([
    _counted("seller_settlement", sales.SELLER_SETTLEMENT_SQL, "total"), _counted("seller_totals", sales.SELLER_TOTALS_SQL, "total_asignaciones"),
    _counted("seller_settlement_errors", sales.SELLER_SETTLEMENT_ERRORS_SQL, None),
    _counted("payroll", payroll.PAYROLL_SQL, "total_haberes"), _counted("payroll_grades", payroll.PAYROLL_GRADES_SQL, "total_haberes"),
    _counted("payroll_errors", payroll.PAYROLL_ERRORS_SQL, None),
    *[_counted(name, sql.replace("02-2024", "06-2024"), amount) for name, sql, amount in (
        ("member_report", marina.MEMBER_REPORT_SQL, "total_consumo_agua_luz"), ("member_usage_grades", marina.MEMBER_USAGE_GRADES_SQL, "total_consumo"),
        ("member_report_errors", marina.MEMBER_REPORT_ERRORS_SQL, None))]])
