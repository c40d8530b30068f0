"""Fixed lookup values of the business domain, kept together and applied as map literals.

Map literals are evaluated inside the generated code of the projection that uses them: no join, no
shuffle, and their size is fixed by this file, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.exprs import col

# Brazilian federative units: official Portuguese name (accents, exact case) → two-letter code.
STATE_CODES: dict[str, str] = {
    "Acre": "AC", "Alagoas": "AL", "Amapá": "AP", "Amazonas": "AM", "Bahia": "BA",
    "Ceará": "CE", "Distrito Federal": "DF", "Espírito Santo": "ES", "Goiás": "GO",
    "Maranhão": "MA", "Mato Grosso": "MT", "Mato Grosso do Sul": "MS", "Minas Gerais": "MG",
    "Pará": "PA", "Paraíba": "PB", "Paraná": "PR", "Pernambuco": "PE", "Piauí": "PI",
    "Rio de Janeiro": "RJ", "Rio Grande do Norte": "RN", "Rio Grande do Sul": "RS",
    "Rondônia": "RO", "Roraima": "RR", "Santa Catarina": "SC", "São Paulo": "SP",
    "Sergipe": "SE", "Tocantins": "TO",
}
UNKNOWN_STATE = "XX"
# Valid regional codes: the 27 state codes plus the unknown marker.
REGION_CODES: tuple[str, ...] = tuple(sorted(STATE_CODES.values())) + (UNKNOWN_STATE,)

# Raw order status → canonical status, per channel (exact, case-sensitive, after trimming).
CANONICAL_STATUS: dict[int, dict[str, str]] = {
    1: {"COMPLETED": "completed", "DELIVERED": "delivered", "IN_TRANSIT": "shipped",
        "CANCELLED": "canceled"},
    2: {"paid": "paid", "cancelled": "canceled", "payment_required": "pending_payment",
        "partially_refunded": "refunded"},
    3: {"Concluído": "completed", "Entregue": "delivered", "Enviado": "shipped",
        "A Enviar": "ready_to_ship", "Não pago": "pending_payment", "Cancelado": "canceled"},
}
UNKNOWN_STATUS = "unknown"

# Channel-1 order statuses that count as a sale, and those that are known at all.
VIDEO_ELIGIBLE = ("COMPLETED", "DELIVERED", "IN_TRANSIT")
VIDEO_KNOWN = VIDEO_ELIGIBLE + ("CANCELLED",)

# Channel-3 line statuses of the monthly product fact.
BAZAAR_COMPLETED = "Concluído"
BAZAAR_CANCELED = "Cancelado"

# Export headers that identify a person directly or indirectly.
PII_DIRECT_HEADERS = ("Usuario comprador",)
PII_INDIRECT_HEADERS = ("Cidade de entrega", "Estado de entrega")

# Cost types that apply to each channel (fixed by the channel, independent of data).
ADS_APPLICABLE = (2, 3)
COST_APPLICABLE = (1, 2, 3)
SHIPPING_APPLICABLE = (2, 3)

CHANNELS = (1, 2, 3)


def map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def state_code(state: str | Column) -> Column:
    """Exact official state name → code; anything else (case, accents, foreign, null) → 'XX'."""
    return F.coalesce(F.try_element_at(map_literal(STATE_CODES), col(state)), F.lit(UNKNOWN_STATE))


def canonical_status(marketplace_id: str | Column, raw_status: str | Column) -> Column:
    flat = {f"{mp}|{raw}": canon for mp, m in CANONICAL_STATUS.items() for raw, canon in m.items()}
    key = F.concat_ws("|", col(marketplace_id).cast("string"), F.trim(col(raw_status)))
    return F.coalesce(F.when(col(raw_status).isNotNull(), F.try_element_at(map_literal(flat), key)),
                      F.lit(UNKNOWN_STATUS))
