"""Grants: flattening, role views and the governed SQL entry point."""

from __future__ import annotations

import pytest

from tierlake.operators import access


@pytest.fixture()
def grants(spark):
    # A made-up grant list in the shape of the lake's grant table.
    rows = [
        ("role/lake-analyst", "curated", "sales_metrics", None, ["SELECT"]),
        ("role/lake-analyst", "curated", "customer_orders_summary", ["customer_id", "total_orders"], ["SELECT"]),
        ("role/lake-analyst", "curated", "customer_orders_summary", ["customer_id", "total_orders"], ["SELECT"]),
        ("role/lake-engineer", "curated", "*", None, ["SELECT", "DESCRIBE"]),
        ("role/lake-auditor", "reporting", "orders_volume", None, ["DESCRIBE"]),
    ]
    return spark.createDataFrame(
        rows, "principal string, database_name string, table_name string, column_names array<string>, permissions array<string>"
    )


@pytest.fixture()
def summary(spark):
    return spark.createDataFrame(
        [("c1", 2, 205.0, 68.3, "REDACTED")],
        "customer_id string, total_orders bigint, total_spent double, avg_order_value double, customer_city string",
    )


def test_effective_grants_collapse_and_need_select(grants):
    rows = sorted(tuple(r) for r in access.effective_column_grants(grants).collect())
    assert rows == [
        ("role/lake-analyst", "curated", "customer_orders_summary", "customer_id"),
        ("role/lake-analyst", "curated", "customer_orders_summary", "total_orders"),
        ("role/lake-analyst", "curated", "sales_metrics", "*"),
        ("role/lake-engineer", "curated", "*", "*"),
    ]


def test_analyst_sees_two_summary_columns(grants, summary):
    g = access.collect_grants(grants)
    view = access.role_view(summary, "curated", "customer_orders_summary", "role/lake-analyst", g)
    assert view.columns == ["customer_id", "total_orders"]
    engineer = access.role_view(summary, "curated", "customer_orders_summary", "role/lake-engineer", g)
    assert engineer.columns == summary.columns


def test_deny_by_default(grants, summary):
    g = access.collect_grants(grants)
    with pytest.raises(access.AccessDenied):
        access.role_view(summary, "curated", "order_details_enriched", "role/lake-analyst", g)
    with pytest.raises(access.AccessDenied):
        access.role_view(summary, "curated", "customer_orders_summary", "role/nobody", g)
    with pytest.raises(access.AccessDenied):
        access.role_view(summary, "curated", "customer_orders_summary", "role/lake-analyst", g, columns=["total_spent"])
    with pytest.raises(access.AccessDenied):
        access.role_view(summary, "reporting", "orders_volume", "role/lake-auditor", g)


def test_governed_sql_narrows_and_refuses(spark, grants, summary, tmp_path):
    path = str(tmp_path / "summary")
    summary.write.parquet(path)
    other = str(tmp_path / "details")
    spark.createDataFrame([("o1", 1.0)], "order_id string, total_price double").write.parquet(other)
    tables = {
        ("curated", "customer_orders_summary"): spark.read.parquet(path),
        ("curated", "order_details_enriched"): spark.read.parquet(other),
    }
    g = access.collect_grants(grants)
    ok = access.governed_sql(spark, "SELECT * FROM customer_orders_summary", "role/lake-analyst", g, tables)
    assert ok.columns == ["customer_id", "total_orders"]
    with pytest.raises(access.AccessDenied):
        access.governed_sql(spark, "SELECT total_spent FROM customer_orders_summary", "role/lake-analyst", g, tables)
    with pytest.raises(access.AccessDenied):
        access.governed_sql(spark, "SELECT * FROM order_details_enriched", "role/lake-analyst", g, tables)
    with pytest.raises(access.AccessDenied):
        access.governed_sql(spark, f"SELECT * FROM parquet.`{other}`", "role/lake-analyst", g, tables)


def test_governed_query_job_matches_monthly_metrics(spark):
    from pyspark.sql import functions as F

    from compare import data_dir
    from tierlake.plans import jobs

    directory = data_dir("sf0.001")
    yearly = {r["order_year"]: r for r in jobs.governed_sql_query(spark, directory).collect()}
    metrics = jobs.sales_metrics(spark, directory).groupBy("order_year").agg(
        F.sum("total_revenue").alias("revenue"), F.sum("total_orders").alias("paid_orders")
    )
    for r in metrics.collect():
        assert yearly[r["order_year"]]["paid_orders"] == r["paid_orders"]
        assert abs(yearly[r["order_year"]]["revenue"] - r["revenue"]) < 1e-6


def test_governed_sql_runs_queries_only(spark, grants, summary, tmp_path):
    path = str(tmp_path / "summary")
    summary.write.parquet(path)
    spark.sql("CREATE DATABASE IF NOT EXISTS governed_test")
    spark.sql(f"CREATE TABLE IF NOT EXISTS governed_test.keep USING parquet LOCATION '{path}'")
    tables = {("curated", "customer_orders_summary"): spark.read.parquet(path)}
    g = access.collect_grants(grants)
    with pytest.raises(access.AccessDenied):
        access.governed_sql(spark, "DROP TABLE governed_test.keep", "role/lake-analyst", g, tables)
    assert spark.catalog.tableExists("governed_test.keep")
    ok = access.governed_sql(spark, "SELECT customer_id FROM customer_orders_summary;", "role/lake-analyst", g, tables)
    assert ok.count() == 1


def test_catalog_names_and_paths_are_refused(spark, grants, summary, tmp_path):
    path = str(tmp_path / "summary")
    summary.write.parquet(path)
    spark.sql("CREATE DATABASE IF NOT EXISTS refused_test")
    spark.sql(f"CREATE TABLE IF NOT EXISTS refused_test.customer_orders_summary USING parquet LOCATION '{path}'")
    tables = {("curated", "customer_orders_summary"): spark.read.parquet(path)}
    g = access.collect_grants(grants)
    run = lambda sql: access.governed_sql(spark, sql, "role/lake-analyst", g, tables)
    assert "total_spent" not in run("WITH s AS (SELECT * FROM customer_orders_summary) SELECT * FROM s").columns
    for name in (f"parquet.`{path}`", "refused_test.customer_orders_summary"):
        with pytest.raises(access.AccessDenied):
            run(f"SELECT * FROM {name}")
        with pytest.raises(access.AccessDenied):
            run(f"SELECT customer_id FROM customer_orders_summary WHERE customer_id IN (SELECT customer_id FROM {name})")


def test_no_statement_shows_an_ungranted_column(spark, grants, summary, tmp_path):
    path = str(tmp_path / "summary")
    summary.write.parquet(path)
    spark.sql("CREATE DATABASE IF NOT EXISTS leak_test")
    spark.sql(f"CREATE TABLE IF NOT EXISTS leak_test.customer_orders_summary USING parquet LOCATION '{path}'")
    tables = {("curated", "customer_orders_summary"): spark.read.parquet(path)}
    g = access.collect_grants(grants)
    run = lambda sql: access.governed_sql(spark, sql, "role/lake-analyst", g, tables)
    # The caller's own views: one shares a granted table's name, one holds everything.
    spark.range(3).createOrReplaceTempView("customer_orders_summary")
    spark.read.parquet(path).createOrReplaceTempView("everything")
    secret = "leak_test.customer_orders_summary"
    for sql in (
        f"SELECT * FROM IDENTIFIER('{secret}')",
        f"SELECT * FROM IDENTIFIER('leak_test' || '.customer_orders_summary')",
        f"SELECT 'x AS (SELECT 1)' AS note, s.* FROM {secret} s",
        f"SELECT (SELECT max(total_spent) FROM {secret}) AS most FROM customer_orders_summary",
        f"SELECT * FROM customer_orders_summary c, LATERAL (SELECT total_spent FROM {secret} s WHERE s.customer_id = c.customer_id)",
        f"WITH s AS (SELECT * FROM parquet.`{path}`) SELECT * FROM s",
        "SELECT * FROM everything",
        f"SELECT customer_id FROM customer_orders_summary) AS a, (SELECT total_spent FROM {secret}",
    ):
        with pytest.raises(access.AccessDenied):
            run(sql)
    assert run("SELECT 'FROM leak_test.x' AS note, count(*) AS n FROM customer_orders_summary -- all").first().n == 1
    assert run("SELECT v FROM VALUES (1), (2) AS t(v)").count() == 2
    assert spark.table("customer_orders_summary").columns == ["id"] and spark.table("everything").count() == 1
    spark.catalog.dropTempView("customer_orders_summary")
    spark.catalog.dropTempView("everything")


def test_catalog_shows_and_explains_only_declared_columns(spark):
    from compare import data_dir
    from tierlake.plans import jobs

    rows = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.lake_data_dictionary(spark, data_dir("sf0.001")).collect()}
    assert len(rows) == 40
    shown = sorted(c for d, t, c in rows if (d, t) == ("processed", "orders"))
    assert shown == ["customer_id", "order_id", "order_month", "order_purchase_timestamp", "order_status", "order_year"]
    customers = jobs.clean_customers(spark, data_dir("sf0.001"))
    filled = customers.where("customer_zip_code_prefix IS NOT NULL").count()
    assert rows["processed", "customers", "customer_zip_code_prefix"] == ("string", "Partial mask", filled, 1)
    # The analyst and the engineer may read the first, only the engineer the second.
    assert rows["curated", "customer_orders_summary", "total_orders"][3] == 2
    assert rows["curated", "customer_orders_summary", "total_spent"][3] == 1
