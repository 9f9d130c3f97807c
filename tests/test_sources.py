"""Seed CSV reading and SQL registration of stored tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from souklake.sources.lake import Lake
from souklake.sources.tables import read_seed_csv


def test_seed_csv_text_header_crlf(spark, work):
    # A made-up seed in the shop's CSV layout: header, CRLF line ends, a phone that
    # inference would read as a number, a city with a space.
    text = (
        "customer_id,first_name,last_name,gender,age,city,email,phone\r\n"
        "CUST-1000,Samir,Bendaly,Male,31,Port Ilyane,a@b.example,+21623115588\r\n"
        "CUST-1001,Rim ,Jel,Female, 55,Oued Miral,,+216 55 381 256\r\n"
    )
    p = Path(work) / "customers.csv"
    p.write_text(text)
    rows = [tuple(r) for r in read_seed_csv(spark, str(p)).collect()]
    assert rows == [
        ("CUST-1000", "Samir", "Bendaly", "Male", "31", "Port Ilyane", "a@b.example", "+21623115588"),
        ("CUST-1001", "Rim ", "Jel", "Female", " 55", "Oued Miral", None, "+216 55 381 256"),
    ]


def test_register_stored_table_for_sql(spark, work):
    lake = Lake(spark, work)
    df = spark.createDataFrame([("Tunis", 5, 2024, 3, 6)], "city string, n long, year int, month int, day int")
    lake.replace_days(df, "gold", "t", [dt.date(2024, 3, 6)])
    name = lake.register("gold", "t")
    assert spark.sql(f"SELECT city, n FROM {name} WHERE day = 6").collect()[0].n == 5
