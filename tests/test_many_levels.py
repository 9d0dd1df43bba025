"""``job`` is free text, so encoding, training and scoring must handle high cardinality."""

from __future__ import annotations

import json

from loanlens.jobs import scoring, training
from loanlens.plans import features
from tests.builders import uid, write_export


def job(number: int) -> str:
    return f"trade {number:05d}"


def export_with_jobs(export_dir, n_jobs):
    """Export one loan per job, plus requests for the first, second, last and an unseen job."""
    numbers = range(1, n_jobs + 1)
    applicant = {"principal_amount": 1, "term_months": 6, "age": 30, "gender": "male"}
    bodies = [
        applicant | {"job": job(n), "product_type": "van"} for n in (1, 2, n_jobs, 0)
    ]
    loan = {"term_months": 6, "product_type": "van"}
    tables = {
        "customers": [{"job": job(n), "birth_date": "1990-01-01"} for n in numbers],
        "accounts": [{"customer_id": uid(n)} for n in numbers],
        "loans": [
            loan | {"account_id": uid(n), "principal_amount": n % 2} for n in numbers
        ],
        "delinquencies": [
            {"loan_id": uid(n), "default_flag": n % 2 == 1} for n in numbers
        ],
        "score_requests": [{"body": json.dumps(body)} for body in bodies],
    }
    tables["loans"][0]["product_type"] = "car"
    return write_export(export_dir, tables)


def test_one_hot_encoding_handles_25_000_job_categories(spark, tmp_path):
    export = export_with_jobs(tmp_path, 25_000)
    columns = sorted(features.model_columns(spark, export).collect())
    assert columns[4:-1] == [
        (n + 2, f"job_{job(n)}", "job", job(n), 1) for n in range(2, 25_001)
    ]
    assert columns[-1] == (25_003, "product_type_van", "product_type", "van", 24_999)

    zeros = "0" * 24_998
    assert [
        row[-2:] for row in sorted(features.encode_requests(spark, export).collect())
    ] == [
        (f"0{zeros}1", 0),
        (f"1{zeros}1", 0),
        (f"{zeros}11", 0),
        (f"0{zeros}1", 1),
    ]
