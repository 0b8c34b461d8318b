"""Raw CSV deliveries load with quotes and nulls intact and clean like Parquet ones."""

from __future__ import annotations

from basketflow.__main__ import main
from basketflow.plans import jobs
from basketflow.plans.layers import Medallion
from basketflow.sources.raw import load_csv_sources, load_sources
from tiny_tables import TABLES, write_tiny_tables

# The tiny tables as delivered CSV text, made up for the tests; a NULL is an empty unquoted field.
CSV_TEXT = {
    "aisles": "aisle_id,aisle\n1,fruit\n2,yogurt\n3,\n,ghost\n",
    "departments": "department_id,department\n10,produce\n20,dairy\n30,\n",
    "products": (
        "product_id,product_name,aisle_id,department_id\n"
        "100,Banana,1,10\n101,Banana,1,10\n"
        '200,"Yogurt 5"" cup, plain",2,20\n'
        "300,Tape,3,30\n400,,1,10\n"
    ),
    "shop_orders": (
        "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
        "9,1,prior,1,0,00,\n10,1,prior,2,1,11,3.0\n100,1,prior,3,6,12,7.9\n11,1,train,4,2,09,5.0\n"
        "20,2,prior,1,0,13,\n21,2,prior,2,7,24,31.0\n30,3,prior,1,3,23,\n40,,prior,1,4,08,\n"
    ),
    "order_lines": (
        "order_id,product_id,add_to_cart_order,reordered\n"
        "9,100,1,0\n9,200,2,0\n10,100,1,1\n10,300,2,0\n100,200,1,1\n100,200,2,1\n100,101,3,0\n"
        "20,101,1,0\n21,101,1,1\n21,400,2,0\n11,100,1,1\n,100,1,0\n"
    ),
    "kpi_expected": (
        "metric,value\ntotal_orders,5.0\ntotal_orders,5.0\nreorder_rate,40.004\nReorder_Rate,40.0\n"
        "avg_days_between_orders,\nbasket_value,12.5\n"
    ),
}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_csv_sources_match_parquet_sources(spark, scratch):
    csv_dir = scratch / "tiny_csv"
    csv_dir.mkdir(exist_ok=True)
    for name, text in CSV_TEXT.items():
        (csv_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    parquet_dir = write_tiny_tables(spark, str(scratch / "tiny_for_csv"))
    from_csv = load_csv_sources(spark, str(csv_dir))
    from_parquet = load_sources(spark, parquet_dir)
    for name in TABLES:
        assert rows(getattr(from_csv, name)) == rows(getattr(from_parquet, name)), name
    csv_layers, parquet_layers = Medallion(from_csv), Medallion(from_parquet)
    for name in csv_layers.silver_tables():
        assert rows(csv_layers.silver_tables()[name]) == rows(parquet_layers.silver_tables()[name]), name
    assert rows(csv_layers.fact) == rows(parquet_layers.fact)


def test_full_refresh_from_csv(spark, scratch):
    csv_dir = scratch / "tiny_csv_refresh"
    csv_dir.mkdir(exist_ok=True)
    for name, text in CSV_TEXT.items():
        (csv_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    report = dict(tuple(r) for r in jobs.full_refresh(spark, load_csv_sources(spark, str(csv_dir)), "tiny_csv_db").collect())
    assert report["bronze_products"] == 5
    assert report["silver_orders"] == 6
    assert report["gold_top_products_by_orders"] == 3


def test_refresh_command_reads_csv_and_keeps_empty_text(spark, scratch):
    csv_dir = scratch / "tiny_csv_command"
    csv_dir.mkdir()
    for name, text in (CSV_TEXT | {"aisles": 'aisle,aisle_id\nfruit,1\n"",2\n,3\n'}).items():
        (csv_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    main(["refresh", str(csv_dir), "--database", "csv_command_db", "--csv"])
    assert rows(spark.table("csv_command_db.silver_aisles")) == [("1", "fruit"), ("2", "")]
