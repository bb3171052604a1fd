"""Column grants and role-shaped views of lake tables.

Spark SQL has no GRANT statement, so access is expressed as data: a grant
list names, per principal, a database, a table (or ``*`` for every table of
the database) and a column list (NULL for every column). A role's view of a
table is the projection onto its granted columns; a table, role or column
without a grant raises. This shapes what a user sees; anyone with file access
can still read the files, so it is not a security boundary on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_COLUMNS = "*"
ALL_TABLES = "*"


class AccessDenied(PermissionError):
    """The principal has no grant for the table or column it asked for."""


def effective_column_grants(grants: DataFrame, permission: str = "SELECT") -> DataFrame:
    """One row per principal, database, table and column the principal may read.

    Only grants whose permissions contain ``permission`` (exact text) count. A
    NULL column list becomes ``*``; repeated grants collapse.
    """
    readable = grants.where(F.array_contains(F.col("permissions"), permission))
    exploded = readable.select(
        "principal",
        "database_name",
        "table_name",
        F.explode(
            F.when(F.col("column_names").isNull(), F.array(F.lit(ALL_COLUMNS))).otherwise(F.col("column_names"))
        ).alias("column_name"),
    )
    return exploded.where(F.col("column_name").isNotNull()).distinct()


def allowed_columns(
    grant_rows: list, principal: str, database: str, table: str, columns: list[str]
) -> list[str]:
    """Columns of ``table`` that ``principal`` may read, in table order.

    ``grant_rows`` are rows of :func:`effective_column_grants`; the grant list
    is small and fixed-size (one row per grant, not per data row), so it is
    collected once per session. Raises :class:`AccessDenied` without a grant.
    """
    granted: set[str] = set()
    for r in grant_rows:
        if r["principal"] != principal or r["database_name"] != database:
            continue
        if r["table_name"] not in (table, ALL_TABLES):
            continue
        granted.add(r["column_name"])
    if not granted:
        raise AccessDenied(f"{principal} has no grant on {database}.{table}")
    if ALL_COLUMNS in granted:
        return list(columns)
    unknown = granted - set(columns)
    visible = [c for c in columns if c in granted]
    if not visible:
        raise AccessDenied(f"{principal} has no readable column of {database}.{table}: {sorted(unknown)}")
    return visible


def collect_grants(grants: DataFrame, permission: str = "SELECT") -> list:
    """The effective grants as a list; the grant table has one row per grant."""
    return effective_column_grants(grants, permission).collect()


def role_view(
    df: DataFrame, database: str, table: str, principal: str, grant_rows: list, columns: list[str] | None = None
) -> DataFrame:
    """What ``principal`` sees of ``df``; raises :class:`AccessDenied` without a grant.

    With ``columns`` the caller asks for specific columns, and any of them
    outside the grant raises.
    """
    visible = allowed_columns(grant_rows, principal, database, table, df.columns)
    if columns is not None:
        refused = [c for c in columns if c not in visible]
        if refused:
            raise AccessDenied(f"{principal} may not read {refused} of {database}.{table}")
        visible = list(columns)
    return df.select(*visible)


# What a query may read besides the granted views: its own values, rows and WITH clauses.
OWN_ROWS = {"OneRowRelation", "LocalRelation", "Range", "CTERelationRef"}


def _foreign_reads(plan, allowed) -> list[str]:
    """Everything an analyzed plan reads but the temporary views in ``allowed`` and rows the query makes itself."""
    name = plan.nodeName()
    if name == "View":
        known = plan.isTempView() and plan.desc().identifier().table() in allowed
        return [] if known else [plan.simpleString(5)]
    below = [seq.apply(i) for seq in (plan.children(), plan.subqueries()) for i in range(seq.length())]
    if plan.children().isEmpty() and name not in OWN_ROWS:
        return [plan.simpleString(5)]
    return [found for node in below for found in _foreign_reads(node, allowed)]


def governed_sql(
    spark: SparkSession,
    sql: str,
    principal: str,
    grant_rows: list,
    tables: dict[tuple[str, str], DataFrame],
) -> DataFrame:
    """Run ``sql`` as ``principal`` over the granted projections of ``tables``.

    While the statement is analyzed, every granted table is a temporary view named ``<database>_<table>`` (and
    plain ``<table>`` when that name is unique) with the granted columns only. The analyzed plan may read nothing
    else, however the statement names it: catalog tables, paths, identifiers put together from text and the
    caller's own views are refused. So is everything but a query. Views that the caller has under these names
    come back afterwards.
    """
    views: dict[str, DataFrame] = {}
    plain: dict[str, list] = {}
    for (database, table), df in tables.items():
        try:
            visible = allowed_columns(grant_rows, principal, database, table, df.columns)
        except AccessDenied:
            continue
        projected = df.select(*visible)
        views[f"{database}_{table}"] = projected
        plain.setdefault(table, []).append(projected)
    for name, frames in plain.items():
        if len(frames) == 1 and name not in views:
            views[name] = frames[0]
    callers = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in views}
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        # Only a query can be a subquery: a command is a syntax error here and never runs.
        result = spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n) AS governed_result")
    except Exception as exc:
        raise AccessDenied(f"{principal} may not run this statement: {exc}") from exc
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in callers.items():
            df.createOrReplaceTempView(name)
    foreign = _foreign_reads(result._jdf.queryExecution().analyzed(), views)
    if foreign:
        raise AccessDenied(f"{principal} may only read {sorted(views)}, not {foreign[:3]}")
    return result
