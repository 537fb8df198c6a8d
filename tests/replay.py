"""A brute-force, day-by-day replay of the retail layers in plain Python.

Used only by tests, as an independent statement of the daily semantics: for
each delivery day in order, upsert that day's rows into each current-state
table, then rebuild the analysis rows of every order touched that day.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq

ENTITIES = {
    "marca": (("id",), ("nome",)),
    "produto": (("id",), ("id_marca", "nome", "categoria")),
    "meta": (("month_id", "id_marca"), ("vlr_meta",)),
    "pedido": (("id",), ("data_pedido_dt", "month_id", "sgl_uf_entrega", "vlr_total")),
    "pedido_item": (("id_pedido", "id_produto"), ("vlr_unitario", "qtd_produto", "flg_cancelado")),
}


def _nulls_first(values):
    return tuple((0, "") if v is None else (1, v) for v in values)


def month_key(d):
    return None if d is None else f"{d.year}-{d.month}"


def load_rows(root: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{root}/{name}.parquet").to_pylist()
    for r in rows:
        if name == "pedido":
            r["data_pedido_dt"] = r["data"]
            r["month_id"] = month_key(r["data"])
        if name == "meta":
            r["month_id"] = None if r["ano"] is None or r["mes"] is None else f"{r['ano']}-{r['mes']}"
    return rows


class Table:
    """Current state of one entity: keyed rows and null-key rows."""

    def __init__(self, keys, values):
        self.keys, self.values = keys, values
        self.keyed: dict[tuple, list] = {}
        self.unkeyed: dict[tuple, list] = {}

    def apply(self, rows: list[dict], day: dt.date) -> None:
        survivors: dict[tuple, tuple] = {}
        for r in rows:
            k = tuple(r[c] for c in self.keys)
            v = tuple(r[c] for c in self.values)
            if k not in survivors or _nulls_first(v) < _nulls_first(survivors[k]):
                survivors[k] = v
        for k, v in survivors.items():
            if any(p is None for p in k):
                self.unkeyed[(k, day)] = [k, v, day, day]
            elif k in self.keyed:
                self.keyed[k] = [k, v, self.keyed[k][2], day]
            else:
                self.keyed[k] = [k, v, day, day]

    def rows(self):
        for k, v, ins, upd in list(self.keyed.values()) + list(self.unkeyed.values()):
            yield dict(zip(self.keys, k)) | dict(zip(self.values, v)) | {"aud_insert_dt": ins, "aud_update_dt": upd}


def replay(root: str, through: dt.date | None = None):
    """Return (silver tables, gold rows) after replaying every delivery day in order."""
    files = {name: load_rows(root, name) for name in ENTITIES}
    by_day = {name: defaultdict(list) for name in ENTITIES}
    for name, rows in files.items():
        for r in rows:
            by_day[name][r["delivery_dt"]].append(r)
    days = sorted({d for name in ENTITIES for d in by_day[name]})
    if through is not None:
        days = [d for d in days if d <= through]
    tables = {name: Table(*spec) for name, spec in ENTITIES.items()}
    gold: dict[str, list[dict]] = {}
    key_days: dict[str, dict[tuple, dt.date]] = defaultdict(dict)
    for day in days:
        for name in ENTITIES:
            tables[name].apply(by_day[name].get(day, []), day)
        touched = {r["id"] for r in by_day["pedido"].get(day, []) if r["id"] is not None}
        touched |= {r["id_pedido"] for r in by_day["pedido_item"].get(day, []) if r["id_pedido"] is not None}
        if not touched:
            continue
        lines_by_order = defaultdict(list)
        for r in tables["pedido_item"].rows():
            if r["id_pedido"] in touched:
                lines_by_order[r["id_pedido"]].append(r)
        products = {k[0]: dict(zip(ENTITIES["produto"][1], e[1])) for k, e in tables["produto"].keyed.items()}
        brands = {k[0]: dict(zip(ENTITIES["marca"][1], e[1])) for k, e in tables["marca"].keyed.items()}
        for o in touched:
            entry = tables["pedido"].keyed.get((o,))
            rows = []
            if entry is not None:
                order = dict(zip(ENTITIES["pedido"][1], entry[1]))
                lines = lines_by_order.get(o) or [None]
                for line in lines:
                    p = products.get(line["id_produto"]) if line else None
                    b = brands.get(p["id_marca"]) if p else None
                    rows.append({
                        "id_pedido": o, "data_pedido_dt": order["data_pedido_dt"], "month_id": order["month_id"],
                        "sgl_uf_entrega": order["sgl_uf_entrega"], "vlr_total": order["vlr_total"],
                        "vlr_unitario": line["vlr_unitario"] if line else None,
                        "qtd_produto": line["qtd_produto"] if line else None,
                        "id_produto": line["id_produto"] if p else None,
                        "nome_produto": p["nome"] if p else None,
                        "categoria_produto": p["categoria"] if p else None,
                        "id_marca": p["id_marca"] if b else None,
                        "nome_marca": b["nome"] if b else None,
                    })
            for r in rows:
                k = (r["id_produto"], r["id_marca"])
                key_days[o].setdefault(k, day)
                r["aud_insert_dt"] = key_days[o][k]
                r["aud_update_dt"] = day
            gold[o] = rows
    gold_rows = [r for rows in gold.values() for r in rows]
    silver = {name: list(t.rows()) for name, t in tables.items()}
    return silver, gold_rows
