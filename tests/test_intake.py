from wayfare.plans.intake import take_in_flight_files


def test_files_are_accepted_or_rejected_whole(spark, tmp_path):
    # Made-up flight files of mixed quality.
    files = {
        "a/good.csv": "note,date,to,from,flightId,passengerId\nx,2019-01-02,fr,uk,7,1\n,, ,uk,7,2\n",
        "a/short.csv": "passengerId,flightId,from,to,date\n1,7\n",
        "b/no date.csv": "passengerId,flightId,from,to,,dates\n1,7,uk,fr,2019-01-02,2019-01-02\n",
        "b/header-only.csv": "passengerId,flightId,from,to,date\n",
        "b/empty.csv": "",
        "b/other.txt": "not a flight file\n",
    }
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    table = str(tmp_path / "rows")
    report = {r["source_file"].replace("%20", " "): tuple(r)[1:] for r in take_in_flight_files(spark, str(tmp_path / "in"), table).collect()}
    every = ["passengerId", "flightId", "from", "to", "date"]
    assert report == {"a/good.csv": ([], 2, 1), "a/short.csv": ([], 1, 0), "b/no date.csv": (["date"], 0, 0),
                      "b/header-only.csv": ([], 0, 0)}
    rows = spark.read.parquet(table)
    assert rows.columns == ["source_file", "line_no", *every]
    assert sorted((r["source_file"], r["line_no"], r["from"]) for r in rows.collect()) == [
        ("a/good.csv", 2, "uk"), ("a/good.csv", 3, "uk"), ("a/short.csv", 2, None)]
