import csv
import os

from tierkit.session import new_work_dir
from tierkit.sources.csv_files import read_csv_raw


def test_read_csv_raw_keeps_text_and_blanks(spark):
    folder = new_work_dir(spark, "csv")
    os.makedirs(folder)
    # made-up CSV drop for the test
    with open(os.path.join(folder, "a.csv"), "w", newline="") as handle:
        writer = csv.writer(handle)
        writer.writerow(["idx", "value", "description"])
        writer.writerow(["007", " 1.50 ", 'say "hi", twice'])
        writer.writerow(["8", "", "two\nlines"])
    rows = sorted(read_csv_raw(spark, folder).collect())
    assert [f.dataType.simpleString() for f in read_csv_raw(spark, folder).schema] == ["string"] * 3
    assert rows == [("007", " 1.50 ", 'say "hi", twice'), ("8", None, "two\nlines")]
