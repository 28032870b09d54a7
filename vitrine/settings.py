"""Tenant settings and business constants.

The two store tenants run the same jobs; only these values differ. Everything that the
storefront shows verbatim (labels, placeholders, care texts) is a setting so that a store
can change it without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Collections that tenant A no longer sells (summer 2019-2023, winter 2019-2022).
RETIRED_COLLECTIONS = (
    "VERÃO 2019", "VERÃO 2020", "VERÃO 2021", "VERÃO 2022", "VERÃO 2023",
    "INVERNO 2019", "INVERNO 2020", "INVERNO 2021", "INVERNO 2022",
)

# Brand kept in tenant B's catalogue; the mark after A is an acute accent (U+00B4).
TENANT_B_BRAND = "BRISA´S"

# Abbreviations expanded in product names, applied in this order as plain substrings.
ABBREVIATIONS = (("MC", "MANGA CURTA"), ("ML", "MANGA LONGA"), ("C/", "COM"))

# Care codes and the text that replaces an unknown one.
CARE_CODE_1 = "MODELO 01"
CARE_CODE_2 = "MODELO 02"
CARE_UNKNOWN = "AJUSTAR INFORMAÇÃO"

# Storefront care texts for the two known care codes (hand wash with a cool iron, and
# hand wash without ironing), as the store shows them.
CARE_TEXT_1 = (
    "MODO DE LAVAGEM: A LAVAGEM DEVE SER FEITA A MÃO, NÃO ALVEJAR E TENTAR "
    "METODO DE CLAREAMENTO, A PEÇA NÃO DEVE SER SECA NA MAQUINA, "
    "PASSAR NO FERRO FRIO, TEMPERATURA MAXIMA 110ºC, "
    "NÃO É PERMITIDO LAVAGEM A SECO, SECAR NA HORIZONTAL SEM TORCER."
)
CARE_TEXT_2 = (
    "MODO DE LAVAGEM: A LAVAGEM DEVE SER FEITA A MÃO, NÃO ALVEJAR E TENTAR "
    "METODO DE CLAREAMENTO, A PEÇA NÃO DEVE SER SECA NA MAQUINA, "
    "NÃO É PERMITIDO LAVAGEM A SECO, SECAR NA HORIZONTAL SEM TORCER, NÃO PASSAR ."
)

# Placeholder for an empty or absent marketing text.
TEXT_MISSING = "NÃO INFORMADO"

# Placeholder for a dimension lookup that finds nothing.
LOOKUP_MISS = "N/A"

# Marketing note type.
MARKETING_NOTE = "DESCRICAO MARKETING"

# Order payload terms: one opaque order type code per route, and for B2C the bank code and
# the single instalment term in days.
B2C_ORDER_TYPE_CODE = "1MTIx1"
B2B_ORDER_TYPE_CODE = "1MTE59"
B2C_BANK = "001"
B2C_INSTALLMENT_DAYS = 120

# Dashboard labels.
SYNCED_LABEL, UNSYNCED_LABEL = "Sincronizado", "Não Sincronizado"
RELEASED_LABEL, RESTRICTED_LABEL = "Em Romaneio", "Restrição"
NO_ERP_NUMBER_LABEL = "Falta Sincronizar"
RECEIVED_STATUS = "Pedido Recebido"
CUSTOMER_ACTIVE = "ATIVO"

# Package defaults of the catalogue (kilograms and the store's package units).
DEFAULT_WEIGHT = Decimal("0.140")
DEFAULT_DIMENSION = Decimal("0.200")

# Length limits of the store tables, in characters.
CATALOG_LIMITS = {"style_code": 30, "sku": 30, "tariff_code": 15, "long_description": 5000}
CATALOG_TEXT_LIMIT = 1000
STOCK_LIMITS = (("barcode", 15), ("sku_key", 500), ("sku_color_key", 500),
                ("style_code", 50), ("variation", 100))
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


@dataclass(frozen=True)
class TenantSettings:
    """What differs between stores."""

    tenant: str
    retail_multiplier: Decimal = Decimal("2.0")
    catalog_scope: str = "A"
    title_suffix: str = "Loja"
    care_text_1: str = CARE_TEXT_1
    care_text_2: str = CARE_TEXT_2
    stock_warehouses: tuple[int, ...] = (1,)
    stocked_style_type: int = 26
    store_customer_code: str = "00000000000000"
    flat_b2c_price: Decimal = Decimal("0.01")
    local_offset_hours: int = -3


TENANTS = {
    "a": TenantSettings(tenant="a", retail_multiplier=Decimal("2.0"), catalog_scope="A"),
    "b": TenantSettings(tenant="b", retail_multiplier=Decimal("1.0"), catalog_scope="B"),
}


def tenant_settings(tenant: str) -> TenantSettings:
    """Settings of a known tenant; an unknown tenant is an error, never a default."""
    try:
        return TENANTS[tenant]
    except KeyError:
        raise ValueError(f"unknown tenant {tenant!r}") from None
