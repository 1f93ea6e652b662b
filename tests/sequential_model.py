"""A plain-Python, row-by-row model of the importer, used as a test oracle.

It reads the same Parquet tables with pandas and walks the jobs one at a
time in import order, exactly as a sequential importer would. It shares no
code with the library.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd

WS = "".join(ch for ch in map(chr, range(0x110000)) if ch.strip() == "")
NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
      "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def none_if_nan(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def fmt_number(x: float) -> str:
    if math.isnan(x):
        return "nan"
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    s = format(Decimal(repr(x + 0.0)), "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return s


def render(row) -> str | None:
    k = row["kind"]
    if k == "text":
        return none_if_nan(row["text_value"])
    if k == "number":
        v = none_if_nan(row["num_value"])
        return None if v is None else fmt_number(float(v))
    if k == "bool":
        v = row["bool_value"]
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else ("True" if v else "False")
    if k == "date":
        v = none_if_nan(row["date_value"])
        return None if v is None else pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    return None


def clean(v):
    if v is None or v in NA:
        return None
    t = v.strip()
    return None if t.lower() in ("", "nan", "none", "n/a") else t


def is_empty(v) -> bool:
    return v is None or v.strip().lower() in ("", "nan", "+nan", "-nan", "none", "n/a")


class Model:
    def __init__(self, folder: str):
        def rd(name):
            return pd.read_parquet(f"{folder}/{name}.parquet")

        self.files = rd("workbook_files")
        self.cells_raw = rd("sheet_cells")
        self.registry = rd("registry_objects")
        self.spec = rd("column_spec")
        self.colls = rd("lab_collections")
        self._build()

    def _build(self):
        default = self.colls[self.colls["default_target"]]["collection"].iloc[0]
        coll_info = {}
        for _, c in self.colls.iterrows():
            path = "/" + (c["space"] or "") + "/" + (c["project"] or "") + "/" + c["code"]
            coll_info[c["collection"]] = (path, list(c["property_keys"]))
        self.workbooks = {}
        for _, f in self.files.iterrows():
            if f["source_file"].rsplit("/", 1)[-1].startswith("~$"):
                continue
            target = f["target_collection"] if f["target_collection"] is not None else default
            path, keys = coll_info.get(target, (target, []))
            self.workbooks[int(f["file_id"])] = dict(source_file=f["source_file"], landed_at=f["landed_at"],
                                                     collection=path, keys=keys)
        cells = {}
        for r in self.cells_raw.to_dict("records"):
            if r["sheet_idx"] != 1 or int(r["file_id"]) not in self.workbooks:
                continue
            cells[(int(r["file_id"]), int(r["sheet_row"]), int(r["col_idx"]))] = (r["kind"], render(r))
        self.cells = cells
        headers = {}
        for (fid, row, col), (_, text) in cells.items():
            if row == 2 and text is not None and text != "":
                headers.setdefault(fid, {})[col] = text
        self.headers = headers
        spec_rows = self.spec.to_dict("records")
        self.spec_rows = spec_rows
        required = [s["header"] for s in spec_rows if s["required"]]
        self.check = {}
        for fid, wb in self.workbooks.items():
            hs = []
            for col in sorted(headers.get(fid, {})):
                h = headers[fid][col]
                if h not in hs:
                    hs.append(h)
            missing = [h for h in required if h not in hs]
            self.check[fid] = (hs, missing)
        rows = {}
        for (fid, row, col), (kind, text) in cells.items():
            if row >= 3:
                rows.setdefault((fid, row), {})[col] = text
        self.data_rows = rows
        self.raw, self.parsed, self.kinds = {}, {}, {}
        for (fid, row), cols in rows.items():
            hmap = headers.get(fid, {})
            fields = {}
            for s in spec_rows:
                cand = [c for c in sorted(hmap) if hmap[c] == s["header"]]
                fields[s["field"]] = cols.get(cand[0]) if cand else None
            self.raw[(fid, row)] = fields
            cleaned = {k: clean(v) for k, v in fields.items()}
            n, c = cleaned["name"], cleaned["code"]
            kind = "blank" if n is None and c is None else "missing_name" if n is None else \
                "missing_code" if c is None else "job"
            self.kinds[(fid, row)] = kind
            if kind == "job" and not self.check[fid][1]:
                self.parsed[(fid, row)] = cleaned

    def ok(self, fid):
        return not self.check[fid][1]

    def classify(self, registry: pd.DataFrame | None = None, replies: dict | None = None):
        """``replies`` maps a job's position to the answer of a registry service that doesn't save it well."""
        reg = self.registry if registry is None else registry
        direct = set(reg["perm_id"]) | set(reg["path"])
        by_code = set(zip(reg["collection"], reg["code"]))
        order = sorted(self.parsed, key=lambda k: (self.workbooks[k[0]]["landed_at"], self.workbooks[k[0]]["source_file"], k[1]))
        created, created_paths, out = set(), set(), {}
        self.order = order
        self.creators = {}
        for key in order:
            j = self.parsed[key]
            coll = self.workbooks[key[0]]["collection"]
            code = j["code"]
            def exists(v):
                return v in direct or (coll, v) in by_code
            if exists(code):
                out[key] = ("skipped", "exists")
                continue
            if (coll, code) in created:
                out[key] = ("skipped", "duplicate_in_run")
                continue
            res = None
            for role in ("resin", "substrate"):
                v = j[f"{role}_id"]
                if is_empty(v):
                    res = ("skipped", f"{role}_empty")
                    break
                if not (exists(v) or v in created_paths or (coll, v) in created):
                    res = ("failed", f"{role}_not_found")
                    break
            if res:
                out[key] = res
                continue
            reply = (replies or {}).get((self.source(key[0]), key[1]))
            out[key] = ("failed", "write_error") if reply else ("created", "ok")
            if reply == "refused":
                continue
            created.add((coll, code))
            created_paths.add(coll + "/" + code)
            self.creators[(coll, code)] = key
        return out

    def source(self, fid):
        return self.workbooks[fid]["source_file"]

    def collection(self, fid):
        return self.workbooks[fid]["collection"]
