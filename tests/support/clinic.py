"""A small clinic, made up for the tests, to which a test adds just the rows that it is about."""

from collections import defaultdict
from datetime import date

SERVICE_DAY = date(2024, 6, 15)


class Clinic:
    """Fluent builder that adds one row per call, with overridable defaults. Child rows reference the latest parent."""

    def __init__(self):
        self.tables = defaultdict(list)
        self.add("patient_master", id=1, lastname="Moss", firstname="Ida")
        self.add("code_master", kind="procedure", code="XRAY", descr="X-ray")
        self.add("code_master", kind="procedure", code="CAST", descr="Plaster cast")
        self.add("party_master", kind="office", srno=1, office_code="N", name="North")
        self.add("party_master", kind="employee", srno=1, name="Lund", firstname="Kim")
        self.add("party_master", kind="plan", srno=1, name="Gold", carrier_id=2)
        self.add("party_master", kind="carrier", srno=2, name="Mutual")

    def add(self, table: str, **values) -> "Clinic":
        self.tables[table].append(values)
        return self

    def bill(self, tran_id: int, **values) -> "Clinic":
        defaults = {
            "bill_no": tran_id,
            "ref_id": tran_id,
            "patient_id": 1,
            "service_from": SERVICE_DAY,
        }
        return self.add("billing_header", tran_id=tran_id, **defaults | values)

    def line(self, sr_id: int = 1, **values) -> "Clinic":
        defaults = {
            "form_flag": "H",
            "billing_id": "XRAY",
            "billing_qty": 1,
            "amount": 100,
            "min_line_id": -1,
        }
        return self.add(
            "billing_detail",
            sr_id=sr_id,
            **self._latest("billing_header") | defaults | values
        )

    def case(self, billing_id: str) -> "Clinic":
        return self.add(
            "case_bill_detail", **self._latest("billing_detail"), billing_id=billing_id
        )

    def payer(self, line_id: int = -1, **values) -> "Clinic":
        return self.add(
            "billing_subdetail",
            **self._latest("billing_detail"),
            line_id=line_id,
            **values
        )

    def owed(self, amount, amt_adjusted=0) -> "Clinic":
        return self.add(
            "billing_aging",
            **self._latest("billing_subdetail"),
            amount=amount,
            amt_adjusted=amt_adjusted
        )

    def receipt(self, receipt_id: int | None, **values) -> "Clinic":
        defaults = {
            "receipt_id": receipt_id,
            "receipt_date": SERVICE_DAY,
            "payment_type": "C",
        }
        return self.add("receipt_detail", **defaults | values)

    def applied(self, amount, **values) -> "Clinic":
        """Apply the latest receipt to the latest payer line."""
        payer_key = self._latest("billing_subdetail")
        receipt_id = self.tables["receipt_detail"][-1]["receipt_id"]
        foreign_key = {
            "srv_tran_id": payer_key["tran_id"],
            "srv_sr_id": payer_key["sr_id"],
            "line_id": payer_key["line_id"],
        }
        return self.add(
            "receipt_subdetail",
            tran_id=receipt_id,
            amount=amount,
            **foreign_key | values
        )

    def _latest(self, table: str) -> dict:
        row = self.tables[table][-1]
        return {
            column: row[column]
            for column in ("tran_id", "sr_id", "line_id")
            if column in row
        }
