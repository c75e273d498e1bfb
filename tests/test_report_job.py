"""The report job from CSV files to CSV files, on legs made up for the test."""

import csv

from wayfare.plans.report import run_report_from_files


def _rows(folder):
    [part] = folder.glob("part-*.csv")
    with open(part, newline="") as file:
        return list(csv.reader(file))


def test_files_in_and_five_reports_out(spark, tmp_path):
    flights, out = tmp_path / "flights", tmp_path / "out"
    flights.mkdir()
    (flights / "a.csv").write_text("passengerId,flightId,from,to,date\n"
                                   "1,10,uk,fr,2017-02-05\n1,11,fr,uk,2017-01-05\n2,10,uk,fr,2017-02-05\n")
    (flights / "b.csv").write_text("date,to,from,flightId,passengerId\n2017-02-06,de,fr,12,2\n")
    (tmp_path / "people.csv").write_text('passengerId,firstName,lastName\n1,"Ann\nMay",Lee\n2,Bo,Ray\n')

    counts = run_report_from_files(spark, str(flights), str(tmp_path / "people.csv"), str(out))

    assert {r.report: r.n_rows for r in counts.collect()} == {
        "flights_per_month": 2, "frequent_flyers": 2, "legs_before_home_file_order": 2,
        "flown_together": 0, "flown_together_between": 0}
    # The first leg listed comes first, whatever its date.
    assert _rows(out / "legs_before_home_file_order") == [["Passenger ID", "Longest Run"], ["2", "2"], ["1", "1"]]
    assert _rows(out / "frequent_flyers")[1:] == [["1", "2", "Ann\nMay", "Lee"], ["2", "2", "Bo", "Ray"]]
    assert len(_rows(out / "flown_together")) == 1
