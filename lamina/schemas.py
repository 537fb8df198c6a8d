"""The retail data contract: delivered files and the three layers' tables.

Names follow the source system (Portuguese): ``nome`` name, ``data`` date,
``ano`` year, ``mes`` month, ``vlr`` amount, ``qtd`` quantity,
``sgl_uf_entrega`` delivery state, ``flg_cancelado`` cancelled flag,
``aud`` audit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, D, F64, I64, I32 = T.StringType(), T.DateType(), T.DoubleType(), T.LongType(), T.IntegerType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Delivered daily files. Every file carries the day it was delivered on.
FILE_SCHEMAS = {
    "marca": struct(("id", S), ("nome", S), ("delivery_dt", D)),
    "produto": struct(("id", S), ("id_marca", S), ("nome", S), ("categoria", S), ("delivery_dt", D)),
    "meta": struct(("ano", I32), ("mes", I32), ("id_marca", S), ("vlr_meta", F64), ("delivery_dt", D)),
    "pedido": struct(("id", S), ("data", D), ("sgl_uf_entrega", S), ("vlr_total", F64), ("delivery_dt", D)),
    "pedido_item": struct(("id_pedido", S), ("id_produto", S), ("vlr_unitario", F64),
                          ("qtd_produto", I64), ("flg_cancelado", S), ("delivery_dt", D)),
}

BRONZE_AUDIT = (("aud_partition_dt", D), ("aud_source", S))
SILVER_AUDIT = (("aud_insert_dt", D), ("aud_update_dt", D))


@dataclass(frozen=True)
class Entity:
    """One business entity as it flows through bronze and silver.

    ``keys`` is the upsert key and ``values`` the remaining business columns;
    within one day, repeated keys are reduced to the row whose values sort
    first. ``partition`` and ``cluster`` are the silver table layout.
    """

    name: str
    file: str
    source: str
    bronze_table: str
    silver_table: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    types: dict[str, T.DataType]
    partition: str = "aud_insert_dt"
    cluster: tuple[str, ...] = ()
    bronze_cluster: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + self.values

    def bronze_schema(self) -> T.StructType:
        return struct(*[(c, self.types[c]) for c in self.columns], *BRONZE_AUDIT)

    def silver_schema(self) -> T.StructType:
        return struct(*[(c, self.types[c]) for c in self.columns], *SILVER_AUDIT)


BRANDS = Entity(
    name="brands", file="marca", source="marca.csv",
    bronze_table="bronze_brands", silver_table="silver_brands",
    keys=("id",), values=("nome",), types={"id": S, "nome": S})

PRODUCTS = Entity(
    name="products", file="produto", source="produto.csv",
    bronze_table="bronze_products", silver_table="silver_products",
    keys=("id",), values=("id_marca", "nome", "categoria"),
    types={"id": S, "id_marca": S, "nome": S, "categoria": S},
    cluster=("categoria",), bronze_cluster=("categoria",))

TARGETS = Entity(
    name="targets", file="meta", source="meta.csv",
    bronze_table="bronze_targets", silver_table="silver_targets",
    keys=("month_id", "id_marca"), values=("vlr_meta",),
    types={"month_id": S, "id_marca": S, "vlr_meta": F64},
    cluster=("month_id",))

ORDERS = Entity(
    name="orders", file="pedido", source="pedido.csv",
    bronze_table="bronze_orders", silver_table="silver_orders",
    keys=("id",), values=("data_pedido_dt", "month_id", "sgl_uf_entrega", "vlr_total"),
    types={"id": S, "data_pedido_dt": D, "month_id": S, "sgl_uf_entrega": S, "vlr_total": F64},
    partition="data_pedido_dt")

ORDER_ITEMS = Entity(
    name="order_items", file="pedido_item", source="pedido_item.csv",
    bronze_table="bronze_order_items", silver_table="silver_order_items",
    keys=("id_pedido", "id_produto"), values=("vlr_unitario", "qtd_produto", "flg_cancelado"),
    types={"id_pedido": S, "id_produto": S, "vlr_unitario": F64, "qtd_produto": I64,
           "flg_cancelado": S})

#: Bronze and silver run their entities in this order.
ENTITIES = (BRANDS, PRODUCTS, TARGETS, ORDERS, ORDER_ITEMS)
ENTITY_BY_FILE = {e.file: e for e in ENTITIES}

GOLD_TABLE = "gold_orders"
GOLD_COLUMNS = (
    ("id_pedido", S), ("data_pedido_dt", D), ("month_id", S), ("sgl_uf_entrega", S),
    ("vlr_total", F64), ("vlr_unitario", F64), ("qtd_produto", I64), ("id_produto", S),
    ("nome_produto", S), ("categoria_produto", S), ("id_marca", S), ("nome_marca", S),
)
GOLD_SCHEMA = struct(*GOLD_COLUMNS, *SILVER_AUDIT)
GOLD_KEY = ("id_pedido", "id_produto", "id_marca")
GOLD_PARTITION = "data_pedido_dt"
GOLD_CLUSTER = ("month_id", "sgl_uf_entrega", "categoria_produto", "nome_marca")
