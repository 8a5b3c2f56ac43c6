"""Small source tables, made up for the tests, in which everything that may go wrong does so often.

Values come from a few choices each, so that keys collide, amounts tie and dates fall on boundaries. Only key
columns are never null, and rows that share the key of a bill, line or payer line are exact copies.
"""

import random
from datetime import UTC, date, datetime, timedelta

from tests.support.tables import Tables

YEAR_END = date(2024, 12, 31)
DAYS = [
    YEAR_END - timedelta(days=age)
    for age in (-9, 0, 16, 30, 31, 60, 61, 89, 90, 91, 183, 184, 215, 400, 800)
]
TIMESTAMPS = [
    datetime(2024, month, 1, tzinfo=UTC)
    + timedelta(minutes=minutes, microseconds=micros)
    for month in (7, 12)
    for minutes, micros in [
        (-900, 0),
        (0, -1),
        (0, 0),
        (30, 0),
        (60, 1),
        (75, 500_000),
        (1440, 0),
        (1440, 1),
    ]
]
AMOUNTS = [
    "-20.00",
    "0.00",
    "0.01",
    "10.00",
    "10.00",
    "30.00",
    "30.01",
    "75.55",
    "1234.56",
    "12000.00",
]
KNOWN_CODES = ["001", "01", "A1", "a1", "É9"]
CODES = [*KNOWN_CODES, *KNOWN_CODES, "A1 ", ""]
LINE_IDS = [-1, -1, -1, 1, 1, 1, 2, 2, -2, 0, 999, 1001]
NAMES = ["Ana", " ana", "AnaBo", "Bo", "Élan", "ÉLAN ", "", " "]
PARTY_IDS = [0, 1, 1, 2, 3, 9]
PATIENT_IDS = [0, 1, 1, 1, 1, 2, 3, 4, 5, 6, 99]


class _RandomDataGenerator(random.Random):
    def row(self, **choices) -> dict:
        """Pick a random value for each column, with a 10% chance of null."""
        return {
            name: None if self.random() < 0.1 else self.choice(list(values))
            for name, values in choices.items()
        }

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Simulate unreliable delivery by randomly dropping, duplicating and shuffling rows."""
        rows = [
            row
            for row in rows
            for _ in range(self.choices([0, 1, 2, 3], [1, 14, 3, 1])[0])
        ]
        return self.sample(rows, len(rows))


def generate_messy_tables(seed: int, num_bills: int = 120) -> Tables:
    rng = _RandomDataGenerator(seed)
    headers = _generate_headers(rng, num_bills)
    lines = [
        line for header in headers for line in _generate_lines(rng, header["tran_id"])
    ]
    payers = [payer for line in lines for payer in _generate_payers(rng, line)]
    cases = [
        _extract_key(line) | rng.row(billing_id=CODES)
        for line in lines
        if rng.random() < 0.5
    ]
    aging = [
        _extract_key(payer) | rng.row(amount=AMOUNTS, amt_adjusted=AMOUNTS[:6])
        for payer in rng.choices(payers, k=6 * num_bills)
    ]
    tables = {
        "billing_header": headers,
        "billing_detail": lines,
        "case_bill_detail": cases,
        "billing_subdetail": payers,
        "billing_aging": aging,
        "receipt_detail": [
            _generate_receipt(rng, 2 * num_bills) for _ in range(2 * num_bills)
        ],
        "receipt_subdetail": [
            _generate_application(rng, payer, 2 * num_bills)
            for payer in rng.choices(payers, k=3 * num_bills)
        ],
        "patient_type_detail": [
            {"patient_id": rng.choice(PATIENT_IDS)}
            | rng.row(srno=[1, 2], patient_type=["GEN", "gen", "VIP", "A1"])
            for _ in range(20)
        ],
        "fee_schedule": [_generate_fee(rng) for _ in range(45)],
    }
    return {
        name: rng.delivered(rows) for name, rows in tables.items()
    } | _generate_master_tables(rng)


def _extract_key(row: dict) -> dict:
    return {name: row[name] for name in ("tran_id", "sr_id", "line_id") if name in row}


def _generate_headers(rng: _RandomDataGenerator, count: int) -> list[dict]:
    """Generate bill headers. Some differ from the previous one only in id and visit, so they share its mart rows."""
    headers = []
    for tran_id in range(-2, count - 2):
        values = rng.row(
            bill_no=range(8),
            service_from=DAYS,
            total_amt=AMOUNTS,
            patient_id=PATIENT_IDS,
            doctor_id=PARTY_IDS,
            perf_provider_id=PARTY_IDS,
            office_id=PARTY_IDS,
            adjustment_bill="NNNNYy",
            createdby_id=PARTY_IDS,
            created_date=TIMESTAMPS,
        )
        values = headers[-1] if headers and rng.random() < 0.3 else values
        headers.append(
            values | rng.row(ref_id=range(count // 3)) | {"tran_id": tran_id}
        )
    return headers


def _generate_lines(rng: _RandomDataGenerator, tran_id: int) -> list[dict]:
    common_values = {
        "form_flag": "H",
        "billing_id": "A1",
        "createdby_id": 1,
        "created_date": TIMESTAMPS[2],
    }
    return [
        {"tran_id": tran_id, "sr_id": sr_id}
        | rng.row(
            form_flag="HHUu",
            billing_id=CODES,
            service_date=DAYS,
            billing_amt=AMOUNTS,
            billing_qty=["1", "1", "0.5", "2.25", "0", "-0.5"],
            amount=AMOUNTS,
            total_ins_paid=AMOUNTS,
            total_patient_paid=AMOUNTS,
            total_ins_writeoff=AMOUNTS,
            total_patient_writeoff=AMOUNTS,
            is_pending=[0, 0, 1, 1, 1, 2],
            min_line_id=LINE_IDS,
            ins_min_line_id=[0, 0, 1, 1, 2, -1],
            ins_balance=AMOUNTS,
            pat_balance=AMOUNTS,
            resp_party_id=[7, 7, 8],
            resp_party_type=["CI", "CI", "PI", "P", "ci"],
            pat_open_credit=AMOUNTS,
            createdby_id=PARTY_IDS,
            created_date=TIMESTAMPS,
            fee_schedule_id=[1, 1, 2, 9],
        )
        | (common_values if rng.random() < 0.3 else {})
        for sr_id in rng.sample([-3, 0, 1, 2, 3, 1023, 1024, 2**40], rng.randrange(7))
    ]


def _generate_payers(rng: _RandomDataGenerator, line: dict) -> list[dict]:
    return [
        _extract_key(line)
        | {"line_id": line_id}
        | rng.row(
            ins_category="IIPi",
            ins_srid=[7, 7, 8],
            insurance_id=PARTY_IDS,
            adjusted_amt=AMOUNTS,
        )
        for line_id in sorted(set(rng.choices(LINE_IDS, k=rng.randrange(6))))
    ]


def _generate_receipt(rng: _RandomDataGenerator, num_receipt_ids: int) -> dict:
    return rng.row(
        receipt_id=range(num_receipt_ids),
        receipt_date=DAYS,
        office_id=PARTY_IDS,
        doctor_id=PARTY_IDS,
        paid_by="IIPPp",
        ins_type="ACPPp",
        insurance_carrier_id=PARTY_IDS,
        insurance_id=PARTY_IDS,
        patient_id=PATIENT_IDS,
        payment_type="AACDEKa",
        amount=AMOUNTS,
        refund_amount=AMOUNTS[:5],
        unapply_amount=AMOUNTS,
        created_date=TIMESTAMPS,
        note=["", "ok", 'said "später"\nagain', "入金" * 500],
    )


def _generate_application(
    rng: _RandomDataGenerator, payer: dict, num_receipt_ids: int
) -> dict:
    return {"tran_id": rng.randrange(num_receipt_ids)} | rng.row(
        srv_tran_id=[payer["tran_id"]],
        srv_sr_id=[payer["sr_id"]],
        line_id=[payer["line_id"]],
        op_type=[
            "0",
            "0",
            "0",
            "1",
            "1",
            "2",
            "01",
            " +1 ",
            "-1",
            "1.0",
            "1\n",
            "",
            "n/a",
            "1" * 30,
        ],
        amount=AMOUNTS,
        refund_amount=AMOUNTS[:5],
    )


def _generate_fee(rng: _RandomDataGenerator) -> dict:
    start_date, end_date = sorted(rng.sample(DAYS, 2))
    return {
        "fee_schedule_id": rng.choice([1, 2]),
        "sr_id": rng.choice([1, 2]),
    } | rng.row(
        cpt_code=CODES,
        approved_amt=AMOUNTS,
        from_date=[start_date] * 9 + [end_date],
        to_date=[end_date] * 9 + [start_date],
    )


def _generate_master_tables(rng: _RandomDataGenerator) -> Tables:
    codes = {"procedure": KNOWN_CODES, "patient_type": ["GEN", "VIP"]}
    return {
        "patient_master": [
            {"id": patient_id}
            | rng.row(
                patient_no=[f"P{patient_id}", f" p{patient_id // 2}", ""],
                lastname=NAMES,
                firstname=NAMES,
                referral_party_id=PARTY_IDS,
            )
            for patient_id in range(30)
        ],
        "party_master": [
            {"srno": srno, "kind": kind}
            | rng.row(
                office_code=["O1", "All"],
                name=NAMES,
                firstname=NAMES,
                carrier_id=PARTY_IDS,
            )
            for kind in ("office", "employee", "referrer", "plan", "carrier")
            for srno in range(4)
        ],
        "code_master": [
            {"code": code, "kind": kind} | rng.row(descr=["Scan", "Röntgen"])
            for kind in codes
            for code in codes[kind]
        ],
    }
