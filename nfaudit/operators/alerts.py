"""The alert queue: production items whose declared taxes disagree with the rates.

Each alert is graded (ALTA, MÉDIA, BAIXA) from its per-tax divergences,
explained in one sentence per flagged tax, and numbered for review from the
largest total divergence down.  The numbering ignores severity on purpose:
severity orders the queue on screen, the number says what is worth most.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nfaudit.functions import labels
from nfaudit.functions.money import plain_amount_text, r2
from nfaudit.operators.audit import TAXES
from nfaudit.operators.ranking import number_descending

# Severity thresholds on absolute divergences, in reais: (ICMS, PIS, COFINS).
HIGH_THRESHOLDS = (50.0, 20.0, 20.0)
MEDIUM_THRESHOLDS = (10.0, 5.0, 5.0)

ALERT_COLUMNS = (
    "prioridade", "severidade", "chave_acesso", "num_item", "emit_nome", "dest_nome",
    "data_emissao", "descricao_produto", "ncm_categoria", "cfop_descricao", "valor_produto",
    "divergencia_total_abs", "descricao_problema",
    "flag_icms_inconsistente", "icms_divergencia", "flag_pis_inconsistente", "pis_divergencia",
    "flag_cofins_inconsistente", "cofins_divergencia", "atualizado_em",
)

# What an alert is before it gets its number and its stamp.
GRADED_COLUMNS = tuple(c for c in ALERT_COLUMNS if c not in ("prioridade", "atualizado_em"))

# Quantiles of the total divergence reported for planning the numbering ranges.
DIVERGENCE_QUANTILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99, 1.0)


def alert_candidates(audited: DataFrame) -> DataFrame:
    """Items flagged true that are known to be production items."""
    return audited.filter(
        (F.col("flag_item_inconsistente") == F.lit(True))
        & (F.col("flag_nota_homologacao") == F.lit(False))
    )


def total_divergence() -> Column:
    """``r2`` of the three absolute divergences added; NULL if any is NULL."""
    parts = [F.abs(F.col(f"{t}_divergencia")) for t in TAXES]
    return r2(parts[0] + parts[1] + parts[2])


def _above(thresholds) -> Column:
    cond = None
    for t, limit in zip(TAXES, thresholds):
        c = F.coalesce(F.abs(F.col(f"{t}_divergencia")) > F.lit(limit), F.lit(False))
        cond = c if cond is None else cond | c
    return cond


def severity() -> Column:
    """ALTA, MÉDIA or BAIXA by strict thresholds; a NULL divergence meets none."""
    return (
        F.when(_above(HIGH_THRESHOLDS), labels.SEVERITY_HIGH)
        .when(_above(MEDIUM_THRESHOLDS), labels.SEVERITY_MEDIUM)
        .otherwise(labels.SEVERITY_LOW)
    )


def problem_description() -> Column:
    """One sentence per flagged tax, in the order ICMS, PIS, COFINS, joined by ' | '."""
    parts = []
    for t in TAXES:
        sentence = F.concat(
            F.lit(f"{t.upper()}: declarado R$"),
            plain_amount_text(F.col(f"{t}_valor_declarado")),
            F.lit(" vs calculado R$"),
            plain_amount_text(F.col(f"{t}_valor_calculado")),
            F.lit(" (dif: R$"),
            plain_amount_text(F.col(f"{t}_divergencia")),
            F.lit(")"),
        )
        parts.append(F.when(F.col(f"flag_{t}_inconsistente") == F.lit(True), sentence))
    return F.concat_ws(" | ", *parts)


def graded_alerts(audited: DataFrame) -> DataFrame:
    """Alert candidates with total divergence, severity and message, not yet numbered."""
    return alert_candidates(audited).withColumns(
        {
            "divergencia_total_abs": total_divergence(),
            "severidade": severity(),
            "descricao_problema": problem_description(),
        }
    )


def number_alerts(alerts: DataFrame) -> DataFrame:
    """``prioridade`` = 1..n by total divergence descending, NULL totals last."""
    return number_descending(alerts, "divergencia_total_abs", ["chave_acesso", "num_item"], "prioridade")


def alert_queue(
    audited: DataFrame,
    run_ts: _dt.datetime | None = None,
    ordered: bool = True,
) -> DataFrame:
    """The alert mart, delivered by severity then total divergence descending."""
    out = numbered_queue(graded_alerts(audited), run_ts)
    return in_queue_order(out) if ordered else out


def numbered_queue(graded: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The alert mart from graded alerts, in no particular order."""
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    return number_alerts(graded).withColumn("atualizado_em", F.lit(run_ts).cast("timestamp")).select(*ALERT_COLUMNS)


def in_queue_order(alerts: DataFrame) -> DataFrame:
    return alerts.orderBy(
        labels.severity_rank(F.col("severidade")), F.col("divergencia_total_abs").desc_nulls_last(), F.col("prioridade"),
    )


def severity_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per severity, highest first; absent severities have no row."""
    return (
        alerts.groupBy("severidade")
        .agg(F.count(F.lit(1)).alias("qtd"))
        .orderBy(labels.severity_rank(F.col("severidade")))
    )


def divergence_quantiles(alerts: DataFrame, quantiles=DIVERGENCE_QUANTILES) -> DataFrame:
    """Approximate quantiles of the non-NULL total divergence; 1.0 is the exact maximum."""
    inner = [q for q in quantiles if q < 1.0]
    values = alerts.filter(F.col("divergencia_total_abs").isNotNull())
    stats = values.agg(
        F.percentile_approx("divergencia_total_abs", inner, 10_000).alias("q"),
        F.max("divergencia_total_abs").alias("top"),
    )
    pairs = [
        F.struct(F.lit(float(q)).alias("quantil"), F.col("q")[i].alias("valor"))
        for i, q in enumerate(inner)
    ]
    if len(inner) < len(quantiles):
        pairs.append(F.struct(F.lit(1.0).alias("quantil"), F.col("top").alias("valor")))
    return (
        stats.filter(F.col("top").isNotNull())
        .select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.quantil", "p.valor")
    )
