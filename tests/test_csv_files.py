import datetime as dt
import os
import tempfile

from cardrisk.plans import feature_jobs


def test_each_file_is_read_by_its_own_header(spark):
    """Invented files: other orders, missing and unknown columns, short lines, and fields with marks of all kinds."""
    folder = tempfile.mkdtemp(prefix="csv-")
    files = {
        "a.csv": 'user_id,amount,timestamp,merchant_name,is_fraud\nu1, 12.5 ,2026-03-05 10:00:00,"A, ""B"" \\ C",1\n'
        'U2,"1,234.00",2026-03-05T10:00:00,"two\nlines\n",yes\nu3,7\nu3,7\n',
        "b.csv": "is_fraud,unknown,amount,user_id\n0,x,-3,  é  \n",
        "upload_id=c d+.csv/part-0.csv": "amount,user_id\r\n1,NA\r\n",
        "upload_id=c d+.csv/part-1.csv": "user_id,amount\nuser_id,amount\n",
        "empty.csv": "",
        "header.csv": "user_id,amount\n",
    }
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as file:
            file.write(text)
    got = feature_jobs.import_csv_files(spark, folder)
    at = dt.datetime(2026, 3, 5, 10)
    rows = {(r.upload_id, r.user_id, r.amount, r.timestamp, r.merchant_name, r.is_fraud) for r in got.collect()}
    assert rows == {
        ("a.csv", "u1", 12.5, at, 'A, "B" \\ C', 1),
        ("a.csv", "U2", None, at, "two\nlines\n", None),
        ("a.csv", "u3", 7.0, None, None, None),
        ("b.csv", "  é  ", -3.0, None, None, 0),
        ("c d+.csv", None, 1.0, None, None, None),
        ("c d+.csv", "user_id", None, None, None, None),
    }
    assert got.count() == 7
