"""CSV drops whose files order or omit columns differently are bound by header name."""

import csv
from dataclasses import replace

import pytest

from enrolscope.sources.csv_files import files_by_header, read_csv_by_header
from enrolscope.sources.extracts import BIOMETRIC, ServiceInputs, extract_schema, read_fact_extract


def test_columns_bound_by_header(spark, tmp_path):
    # Made-up extract files: the second reorders the columns, the third lacks the last measure.
    (tmp_path / "a.csv").write_text(
        "date,state,district,pincode,bio_age_5_17,bio_age_17_,source_file,received_at\n"
        "01-03-2025,Goa,North Goa,403506,5,6,a.csv,2025-04-03T10:00:00Z\n"
        "02-03-2025,Goa,South Goa,403704.0,7,8,a.csv,2025-04-03T10:00:00Z\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text(
        "state,date,bio_age_17_,bio_age_5_17,district,pincode,source_file,received_at\n"
        "Bihar,03-03-2025,9,10,Patna,800001,b.csv,2025-04-04T10:00:00Z\n", encoding="utf-8")
    (tmp_path / "c.csv").write_text(
        "date,state,district,pincode,bio_age_5_17,source_file,received_at\n"
        "04-03-2025,Assam,Kamrup,781001,11,c.csv,2025-04-05T10:00:00Z\n", encoding="utf-8")
    df = read_csv_by_header(spark, str(tmp_path), extract_schema(BIOMETRIC))
    rows = {r.district: r for r in df.collect()}
    assert set(rows) == {"North Goa", "South Goa", "Patna", "Kamrup"}
    assert (rows["Patna"].state, rows["Patna"].bio_age_5_17, rows["Patna"].bio_age_17_) == ("Bihar", 10, 9)
    assert rows["Kamrup"].bio_age_17_ is None and rows["Kamrup"].bio_age_5_17 == 11
    assert rows["South Goa"].pincode == "403704.0"
    assert rows["North Goa"].received_at.year == 2025


def test_wide_files_and_file_metadata(spark, tmp_path):
    # Made-up file with the measures behind 66 other columns, and no columns about the file.
    extra = [f"x{i}" for i in range(66)]
    (tmp_path / "wide.csv").write_text(
        ",".join([*extra, "date", "state", "district", "pincode", "bio_age_5_17", "bio_age_17_"]) + "\n"
        + ",".join(["0"] * 66 + ["01-03-2025", "Goa", "North Goa", "403506", "5", "6"]) + "\n", encoding="utf-8")
    row, = read_csv_by_header(spark, str(tmp_path), extract_schema(BIOMETRIC)).collect()
    assert (row.bio_age_5_17, row.bio_age_17_, row.source_file) == (5, 6, "wide.csv")
    assert row.received_at is not None


def test_folder_without_files_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_by_header(spark, str(tmp_path), extract_schema(BIOMETRIC))


def test_parquet_files_with_missing_columns(spark, tmp_path):
    # Made-up extract files: the first, by name, lacks the last measure.
    full = spark.createDataFrame([("01-03-2025", "Goa", 5, 7)], "date string, state string, bio_age_5_17 long, bio_age_17_ long")
    full.drop("bio_age_17_").coalesce(1).write.parquet(str(tmp_path / "in"))
    full.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    inputs = replace(ServiceInputs.in_folder(str(tmp_path)), biometric=str(tmp_path / "in"))
    rows = read_fact_extract(spark, inputs, "biometric").collect()
    assert sorted(r.bio_age_17_ or 0 for r in rows) == [0, 7]


def test_quotes_line_breaks_and_other_files(spark, tmp_path):
    # Made-up extract lines; the folder also holds a file that is no CSV.
    rows = [["01-03-2025", 'North "A" Goa', "403506"], ["02-03-2025", "South\nGoa", ""], ["03-03-2025", "  Goa ", "x,y"]]
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8") as out:
        csv.writer(out, quoting=csv.QUOTE_ALL).writerows([["date", "district", "pincode"], *rows])
    (tmp_path / "README.txt").write_text("date,district\nnot,data\n")
    got = read_csv_by_header(spark, str(tmp_path), extract_schema(BIOMETRIC)).select("date", "district", "pincode")
    assert sorted(map(list, got.collect())) == [[d, n, p or None] for d, n, p in rows]


def test_headers_follow_the_rules_of_values(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('\ufeff\r\n"date","say ""x""","district"\r\n1,2,3\r\n'.encode())
    row, = read_csv_by_header(spark, str(tmp_path), extract_schema(BIOMETRIC)).collect()
    assert (row.date, row.district) == ("1", "3")


def test_headers_are_found_without_reading_the_lines(spark, tmp_path):
    files = [str(tmp_path / name) for name in ("a 1%20.csv", "b.csv", "empty.csv")]
    for file, text in zip(files, ("\n\u0101,b\n1,2\n", "b,a\r\n1,2\r\n", "\n\n")):
        with open(file, "w", newline="", encoding="utf-8") as out:
            out.write(text)
    spark.sparkContext.setJobGroup("headers", "headers")
    try:
        groups = files_by_header(spark, files)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert groups == {(("\u0101", "b"), True): files[:1], (("b", "a"), False): files[1:2]}
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
