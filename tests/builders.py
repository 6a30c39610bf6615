"""Small hand-made table folders for scenario tests.

``table_folder`` writes one Parquet file per table with the declared schema;
tables that a test does not mention are written empty, so every job can run
on the folder.  Stored flags are smallints, as in the real tables.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac
import json
import tempfile
from decimal import Decimal

from payledger import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def table_folder(spark, tables: dict[str, list[dict]]) -> str:
    root = tempfile.mkdtemp(prefix="payledger-tables-")
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        names = [f.name for f in schema.fields]
        for r in rows:
            unknown = set(r) - set(names)
            assert not unknown, f"{name}: unknown columns {unknown}"
        data = [tuple(r.get(c) for c in names) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


# Made-up signing key and references for tests only.
TEST_KEY_HEX = bytes(range(32)).hex()


def sign(key_hex: str, fields: list) -> str:
    text = ":".join("" if f is None else str(f) for f in fields)
    mac = hmac.new(bytes.fromhex(key_hex), text.encode("utf-8"), hashlib.sha256).digest()
    return base64.b64encode(mac).decode()


def item(psp, merchant_ref, value=1000, currency="USD", event="AUTHORISATION", success="true",
         key_hex=TEST_KEY_HEX, original=None, account="shop-a", token=None, signature=None, reason=None):
    """A notification item signed with ``key_hex`` (made up for tests)."""
    sig = signature if signature is not None else sign(
        key_hex, [psp, original, account, merchant_ref, value, currency, event, success]
    )
    extra = {"hmacSignature": sig}
    if token is not None:
        extra["recurring.recurringDetailReference"] = token
    body = {
        "pspReference": psp, "originalReference": original, "merchantAccountCode": account,
        "merchantReference": merchant_ref, "eventCode": event, "success": success, "reason": reason,
        "additionalData": extra,
    }
    if value is not None or currency is not None:
        body["amount"] = {"value": value, "currency": currency}
    return {"NotificationRequestItem": body}


def body(*items) -> str:
    return json.dumps({"live": "false", "notificationItems": list(items)})
