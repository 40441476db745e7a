"""Labels for operation codes (CFOP), product chapters (NCM) and alert severity.

The label texts are part of the published data: the marts and the quality
checks compare them as exact Unicode strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CFOP direction and scope by the first digit of the code.
CFOP_CATEGORIES = {
    "1": "Entrada Estadual",
    "2": "Entrada Interestadual",
    "3": "Entrada Exterior",
    "5": "Saída Estadual",
    "6": "Saída Interestadual",
    "7": "Saída Exterior",
}
CFOP_UNKNOWN = "CFOP Desconhecido"
CFOP_CATEGORY_LABELS = (*CFOP_CATEGORIES.values(), CFOP_UNKNOWN)

# CFOP descriptions: in-state and interstate code of each pair, then the text.
CFOP_DESCRIPTIONS = (
    ("5101", "6101", "Venda de Produção Própria"),
    ("5102", "6102", "Venda de Mercadoria Adquirida"),
    ("5201", "6201", "Devolução de Compra"),
    ("5202", "6202", "Devolução de Venda"),
    ("5411", "6411", "Devolução c/ Substituição Tributária"),
    ("5910", "6910", "Remessa para Demonstração"),
    ("5949", "6949", "Outras Saídas"),
)
CFOP_UNMAPPED_PREFIX = "Operação não mapeada: "

# NCM chapter (first two digits of the product code) and its name.
NCM_CHAPTERS = {
    "84": "Máquinas e Equipamentos",
    "85": "Equipamentos Elétricos/Eletrônicos",
    "94": "Móveis e Mobiliário",
    "48": "Papel e Papelão",
    "39": "Plásticos",
    "73": "Obras de Ferro ou Aço",
    "90": "Instrumentos de Precisão",
}

# Alert severities from the highest down, with their sort rank.
SEVERITY_HIGH = "ALTA"
SEVERITY_MEDIUM = "MÉDIA"
SEVERITY_LOW = "BAIXA"
SEVERITIES = (SEVERITY_HIGH, SEVERITY_MEDIUM, SEVERITY_LOW)


def cfop_category(cfop: Column) -> Column:
    """Direction and scope from the first character; never NULL."""
    first = F.substring(cfop, 1, 1)
    expr = None
    for digit, label in CFOP_CATEGORIES.items():
        cond = cfop.isNotNull() & (first == digit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(CFOP_UNKNOWN)


def cfop_description(cfop: Column) -> Column:
    """Description of the whole code; unmapped codes are quoted; NULL stays NULL."""
    expr = None
    for state_code, interstate_code, label in CFOP_DESCRIPTIONS:
        cond = cfop.isin(state_code, interstate_code)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.concat(F.lit(CFOP_UNMAPPED_PREFIX), cfop))


def ncm_category(ncm: Column) -> Column:
    """Name of the product chapter; other chapters are quoted; NULL stays NULL."""
    chapter = F.substring(ncm, 1, 2)
    expr = None
    for code, label in NCM_CHAPTERS.items():
        cond = chapter == code
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.concat(F.lit("Outros (NCM "), chapter, F.lit(")")))


def severity_rank(severity: Column) -> Column:
    """0 for the highest severity, then 1, 2; unknown labels sort last."""
    return (
        F.when(severity == SEVERITY_HIGH, 0)
        .when(severity == SEVERITY_MEDIUM, 1)
        .when(severity == SEVERITY_LOW, 2)
        .otherwise(3)
    )
