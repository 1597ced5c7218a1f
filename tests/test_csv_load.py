"""From CSV files to tables and a report, with odd text and rejected records."""

from pipelens.plans import refresh, reports, tables
from pipelens.sources import warehouse

FILES = {
    "accounts": ['account,sector,year,revenue,employees,office,parent', '"A, ""B"" \\ C\nÉ ",tech,1999, 1.50 ,7,"Town, X",',
                 "Twice,a,,,,,", "Twice,b,,,,,", "Null,\\N,,,,,\\N"],
    "products": ["product,series,price", "P,S,10", "GTX Pro,S,20"],
    "sales_teams": ["agent,manager,office", "Ann,Mia,X"],
    "sales_pipeline": ["id,agent,product,account,stage,engaged,closed,value",
                       '1,Ann,GTXPro,"A, ""B"" \\ C\nÉ ",Won,2024-01-01,2024-01-02,5.00',
                       "2,Ann,P,,Engaging,,,", "2,Ann,P,,Won,,2024-01-01,1", "3,Ann,P,,Lost,2024-02-30,2024-01-01,0",
                       "4,Ann,P,,Lost,,2024-01-01,0", "4,Ann,P,,Lost,,2024-01-01,0"],
}


def test_csv_to_report(spark, tmp_path):
    for name, lines in FILES.items():
        (tmp_path / f"{name}.csv").write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    for _ in range(2):  # a rerun gives the same
        summary = refresh.load_tables_from_csv(spark, str(tmp_path), "csv_test", f"{tmp_path}/tables")
        found = {r.table_name: (r.csv_rows, r.loaded_rows, r.rejected_rows) for r in summary.collect()}
        assert found == {"accounts": (4, 2, 2), "products": (2, 2, 0), "sales_teams": (1, 1, 0), "deals": (6, 2, 3)}
    sales = tables.from_namespace(spark, "csv_test")
    assert {r.account: r.sector for r in sales.accounts.collect()} == {'A, "B" \\ C\nÉ ': "tech", "Null": None}
    assert [(r.Account, r.Sector) for r in reports.top_accounts(sales.deals, sales.accounts).collect()] == [
        ('A, "B" \\ C\nÉ ', "tech")
    ]
    rejected = spark.table("csv_test.deals_quarantine").collect()
    assert sorted((r.opportunity_id, r.reasons) for r in rejected) == [
        ("2", ["opportunity_id:repeated_key"]),
        ("2", ["opportunity_id:repeated_key"]),
        ("3", ["engage_date:bad_date"]),
    ]


def test_a_failed_load_leaves_the_tables(spark, tmp_path):
    for name, lines in FILES.items():
        (tmp_path / f"{name}.csv").write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    refresh.load_tables_from_csv(spark, str(tmp_path), "csv_fail", f"{tmp_path}/tables")
    before = spark.table("csv_fail.products").collect()
    (tmp_path / "sales_pipeline.csv").rename(tmp_path / "gone")
    (tmp_path / "products.csv").write_text("product,series,price\nQ,S,1\n")
    try:
        refresh.load_tables_from_csv(spark, str(tmp_path), "csv_fail", f"{tmp_path}/tables")
    except Exception as error:
        assert "PATH_NOT_FOUND" in str(error)
    assert spark.table("csv_fail.products").collect() == before


def test_damaged_records_are_set_aside(spark, tmp_path):
    # Damaged on purpose: short and long records, words for numbers, and texts that look like NULL.
    files = {
        "accounts": ["h", "\\\\N,tech,1999,1.50,7,X,", "Short,a", "Lots,a,1999,lots,7,X,", "Lots,a,1999,lots,7,X,",
                     "Half,a,1999.5,1,7,X,", "Long,a,1999,1,7,X,,", "Fine,a, ,,\\N,X,\\\\\\N", "\\N,a,1,1,1,X,"],
        "sales_pipeline": ["h", "1,Ann,P,\\\\N,Won,,2024-01-01,5", "2,Ann,P,A,Won", "3,Ann,P,A,Won,,2024-01-01,5,x",
                           "4,Ann,P,A,Won,TBD,2024-01-01,5", '5,Ann,P,"A\nB",Lost,,2024-01-01,many', f"{'6' * 51},Ann,P,A,Won,,,"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    loaded = ("accounts", "deals")
    for _ in range(2):
        summary = refresh.load_tables_from_csv(spark, str(tmp_path), "csv_damaged", f"{tmp_path}/tables", loaded)
        assert {tuple(r) for r in summary.collect()} == {("accounts", 8, 2, 6), ("deals", 6, 1, 5)}
        found = refresh.malformed_records(spark, "csv_damaged", loaded).collect()
        assert {tuple(r) for r in found} == {
            ("accounts", "Short", "field_count", 1), ("accounts", "Lots", "bad_value", 2), ("accounts", "Half", "bad_value", 1),
            ("accounts", "Long", "field_count", 1), ("deals", "2", "field_count", 1), ("deals", "3", "field_count", 1),
            ("deals", "4", "bad_value", 1), ("deals", "5", "bad_value", 1),
        }
    accounts = {r.account: (r.employees, r.subsidiary_of) for r in spark.table("csv_damaged.accounts").collect()}
    assert accounts == {"\\N": (7, None), "Fine": (None, "\\\\N")}
    assert [r.account for r in spark.table("csv_damaged.deals").collect()] == ["\\N"]
    texts = {r.record.strip() for r in spark.table("csv_damaged.deals_quarantine").filter("malformed = 'field_count'").collect()}
    assert texts == {"2,Ann,P,A,Won", "3,Ann,P,A,Won,,2024-01-01,5,x"}


def test_a_table_with_new_columns(spark, tmp_path):
    for columns in ("id", "id, 'x' as more"):
        written = warehouse.publish(spark, spark.range(2).selectExpr(*columns.split(", ")), "changed", "t", str(tmp_path))
    assert written.columns == ["id", "more"] and written.count() == 2
