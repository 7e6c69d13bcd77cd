"""The target change feed: merge, history, and attainment after merging.

A change is valid when its operation, trimmed and case-folded, is 'upsert'
or 'delete'; identical repeated deliveries count once.  Changes of a product
are ordered by when they were made (``alterado_em``, then ``alteracao_id``),
never by arrival, so a late change cannot overwrite a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.revenue import target_attainment
from salesmart.operators.sequence import with_next


def operation(c: str | Column = "operacao") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Distinct valid changes with the operation normalised to upsert / delete."""
    return (
        changes.select("alteracao_id", "produto", "operacao", "meta_receita", "alterado_em")
        .distinct()
        .withColumn("operacao", operation())
        .where(F.col("operacao").isin("upsert", "delete"))
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per product: a max over (alterado_em, alteracao_id), map-side combined."""
    return (
        valid_changes(changes)
        .groupBy("produto")
        .agg(F.max(F.struct("alterado_em", "alteracao_id", "operacao", "meta_receita")).alias("_w"))
        .select("produto", F.col("_w.operacao").alias("operacao"), F.col("_w.meta_receita").alias("meta_receita"))
    )


def merge_targets(targets: DataFrame, winners: DataFrame) -> DataFrame:
    """Targets after applying one winning change per product.

    Products without a change keep all their rows (repeats and null keys
    included); an upsert leaves exactly one row, a delete none.
    """
    untouched = targets.select("produto", "meta_receita").join(winners.select("produto"), on="produto", how="left_anti")
    upserts = winners.where(F.col("operacao") == "upsert").select("produto", "meta_receita")
    return untouched.unionByName(upserts)


def upsert_targets(targets: DataFrame, changes: DataFrame) -> DataFrame:
    return merge_targets(targets, latest_changes(changes))


def target_history(changes: DataFrame) -> DataFrame:
    """One validity interval per valid upsert: from its time to the product's next valid change."""
    ordered = with_next(valid_changes(changes), "produto", ["alterado_em", "alteracao_id"], ["alterado_em"])
    return ordered.where(F.col("operacao") == "upsert").select(
        "alteracao_id",
        "produto",
        "meta_receita",
        F.col("alterado_em").alias("valido_de"),
        F.col("next_alterado_em").alias("valido_ate"),
    )


def attainment_after_upserts(sales: DataFrame, targets: DataFrame, changes: DataFrame) -> DataFrame:
    return target_attainment(sales, upsert_targets(targets, changes))


_VALID_CHANGES_SQL = """
SELECT DISTINCT alteracao_id, produto, lower(trim(operacao, ' ')) AS operacao, meta_receita, alterado_em
FROM metas_alteracoes WHERE lower(trim(operacao, ' ')) IN ('upsert', 'delete')
"""

UPSERT_TARGETS_SQL = f"""
WITH c AS ({_VALID_CHANGES_SQL}),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY produto ORDER BY alterado_em DESC, alteracao_id DESC) = 1)
SELECT produto, meta_receita FROM metas m WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.produto = m.produto)
UNION ALL
SELECT produto, meta_receita FROM w WHERE operacao = 'upsert'
"""

TARGET_HISTORY_SQL = f"""
WITH c AS ({_VALID_CHANGES_SQL}),
h AS (SELECT *, lead(alterado_em) OVER (PARTITION BY produto ORDER BY alterado_em, alteracao_id) AS valido_ate FROM c)
SELECT alteracao_id, produto, meta_receita, alterado_em AS valido_de, valido_ate FROM h WHERE operacao = 'upsert'
"""

ATTAINMENT_AFTER_UPSERTS_SQL = f"""
WITH t AS ({UPSERT_TARGETS_SQL}),
r AS (SELECT produto, SUM(quantidade * preco_unitario) AS receita_total FROM vendas WHERE produto IS NOT NULL GROUP BY produto)
SELECT r.produto, CAST(r.receita_total AS DOUBLE) AS receita_total, CAST(t.meta_receita AS DOUBLE) AS meta_receita,
       CASE WHEN r.receita_total >= t.meta_receita THEN 'SIM' ELSE 'NAO' END AS atingiu_meta
FROM r JOIN t ON r.produto = t.produto
"""
