"""Reference SQL (DuckDB) for the landing-file rules, over the stored lines ``arquivos_csv``.

The same rules as :mod:`salesmart.operators.landing_csv`, written
independently in SQL: fields split on commas outside double quotes (a
malformed quoted line is one field), header binding by name, declared types
checked with anchored patterns and ``TRY_CAST``.
"""

from __future__ import annotations

# Quoted fields keep their quotes here and are unquoted afterwards.
_FIELD = ''',("(?:[^"]|"")*"|[^,"][^,]*|)'''


def _fields(x: str) -> str:
    prefixed = f"(',' || {x})"
    return (
        f"CASE WHEN strpos({x}, '\"') = 0 THEN string_split({x}, ',') "
        f"WHEN array_to_string(regexp_extract_all({prefixed}, '{_FIELD}', 0), '') = {prefixed} "
        f"THEN list_transform(regexp_extract_all({prefixed}, '{_FIELD}', 1), "
        f"lambda f: CASE WHEN f[1] = '\"' THEN replace(f[2:-2], '\"\"', '\"') ELSE f END) "
        f"ELSE [{x}] END"
    )


def _int_ok(t: str) -> str:
    return f"(regexp_full_match({t}, '-?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"


def _date_ok(t: str) -> str:
    return f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({t} AS DATE) IS NOT NULL)"


def _money_ok(t: str) -> str:
    return f"(regexp_full_match({t}, '-?[0-9]+([.][0-9]{{1,2}})?') AND TRY_CAST({t} AS DECIMAL(18,2)) IS NOT NULL)"


def _value(name: str) -> str:
    return f"nullif(campos[coalesce(list_position(cab, '{name}'), 0)], '')"


_LINES = f"""
h AS (SELECT arquivo,
             {_fields("CASE WHEN starts_with(texto, chr(65279)) THEN texto[2:] ELSE texto END")} AS cab
      FROM arquivos_csv WHERE linha = 1),
d AS (SELECT arquivo, linha, texto, {_fields("texto")} AS campos FROM arquivos_csv WHERE linha > 1 AND texto <> ''),
j AS (SELECT d.*, h.cab FROM d JOIN h USING (arquivo))
"""

SALES_LINES_CTE = f"""
{_LINES},
v AS (SELECT arquivo, linha, texto, cab, campos,
             {_value("id")} AS t_id, {_value("data")} AS t_data, {_value("produto")} AS produto,
             {_value("quantidade")} AS t_q, {_value("preco_unitario")} AS t_p, {_value("canal")} AS canal
      FROM j WHERE arquivo LIKE 'vendas/%'),
s AS (SELECT arquivo, linha, texto,
             TRY_CAST(t_id AS BIGINT) AS id, TRY_CAST(t_data AS DATE) AS data, produto,
             TRY_CAST(t_q AS BIGINT) AS quantidade, TRY_CAST(t_p AS DECIMAL(18,2)) AS preco_unitario, canal,
             CASE WHEN NOT list_has_all(cab, ['id','data','produto','quantidade','preco_unitario']) THEN 'missing_column'
                  WHEN len(campos) <> len(cab) THEN 'field_count'
                  WHEN t_id IS NOT NULL AND NOT {_int_ok("t_id")} THEN 'bad_id'
                  WHEN t_data IS NOT NULL AND NOT {_date_ok("t_data")} THEN 'bad_data'
                  WHEN t_q IS NOT NULL AND NOT {_int_ok("t_q")} THEN 'bad_quantidade'
                  WHEN t_p IS NOT NULL AND NOT {_money_ok("t_p")} THEN 'bad_preco' END AS motivo
      FROM v),
bad_sales AS (SELECT DISTINCT arquivo FROM s WHERE motivo IS NOT NULL
              UNION SELECT arquivo FROM h WHERE arquivo LIKE 'vendas/%'
                AND NOT list_has_all(cab, ['id','data','produto','quantidade','preco_unitario'])),
loaded_sales AS (SELECT arquivo, linha, id, data, produto, quantidade, preco_unitario, canal FROM s
                 WHERE arquivo NOT IN (SELECT arquivo FROM bad_sales))
"""

TARGET_LINES_CTE = f"""
{_LINES},
vt AS (SELECT arquivo, linha, texto, cab, campos, {_value("produto")} AS produto, {_value("meta_receita")} AS t_m
       FROM j WHERE arquivo LIKE 'metas/%'),
st AS (SELECT arquivo, linha, texto, produto, TRY_CAST(t_m AS DECIMAL(18,2)) AS meta_receita,
              CASE WHEN NOT list_has_all(cab, ['produto','meta_receita']) THEN 'missing_column'
                   WHEN len(campos) <> len(cab) THEN 'field_count'
                   WHEN t_m IS NOT NULL AND NOT {_money_ok("t_m")} THEN 'bad_meta' END AS motivo
       FROM vt),
bad_targets AS (SELECT DISTINCT arquivo FROM st WHERE motivo IS NOT NULL
                UNION SELECT arquivo FROM h WHERE arquivo LIKE 'metas/%' AND NOT list_has_all(cab, ['produto','meta_receita'])),
loaded_targets AS (SELECT arquivo, linha, produto, meta_receita FROM st WHERE arquivo NOT IN (SELECT arquivo FROM bad_targets))
"""

INGEST_SALES_SQL = f"WITH {SALES_LINES_CTE} SELECT * FROM loaded_sales"

INGEST_TARGETS_SQL = f"WITH {TARGET_LINES_CTE} SELECT * FROM loaded_targets"

QUARANTINE_SALES_LINES_SQL = f"WITH {SALES_LINES_CTE} SELECT arquivo, linha, texto, motivo FROM s WHERE motivo IS NOT NULL"

QUARANTINE_TARGET_LINES_SQL = f"WITH {TARGET_LINES_CTE} SELECT arquivo, linha, texto, motivo FROM st WHERE motivo IS NOT NULL"

PASSING_SALES_LINES_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT arquivo, linha, id, data, produto, quantidade, preco_unitario, canal FROM s WHERE motivo IS NULL
"""

END_TO_END_ATTAINMENT_SQL = f"""
WITH {SALES_LINES_CTE}, {TARGET_LINES_CTE.replace(_LINES + ",", "").strip()},
r AS (SELECT produto, SUM(quantidade * preco_unitario) AS receita FROM loaded_sales WHERE produto IS NOT NULL GROUP BY produto)
SELECT r.produto, CAST(r.receita AS DOUBLE) AS receita_total, CAST(t.meta_receita AS DOUBLE) AS meta_receita,
       CASE WHEN r.receita >= t.meta_receita THEN 'SIM' ELSE 'NAO' END AS atingiu_meta
FROM r JOIN loaded_targets t ON r.produto = t.produto
"""

REVENUE_BY_CHANNEL_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT canal, CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita, COUNT(*) AS linhas,
       COUNT(DISTINCT arquivo) AS arquivos
FROM loaded_sales GROUP BY canal
"""

CSV_SCAN_INFERRED_SQL = f"""
WITH {_LINES},
hc AS (SELECT arquivo, unnest(cab) AS coluna, generate_subscripts(cab, 1) AS posicao FROM h),
dv AS (SELECT arquivo, unnest(campos) AS valor, generate_subscripts(campos, 1) AS posicao FROM d),
f AS (SELECT arquivo, posicao,
             COUNT(*) AS n,
             bool_and({_int_ok("valor")}) AS is_int,
             bool_and(regexp_full_match(valor, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')) AS is_num,
             bool_and({_date_ok("valor")}) AS is_date
      FROM dv WHERE valor <> '' GROUP BY arquivo, posicao)
SELECT hc.arquivo, CAST(hc.posicao AS INTEGER) AS posicao, hc.coluna,
       CASE WHEN f.n IS NULL THEN 'string' WHEN f.is_int THEN 'bigint' WHEN f.is_num THEN 'double'
            WHEN f.is_date THEN 'date' ELSE 'string' END AS tipo
FROM hc LEFT JOIN f ON f.arquivo = hc.arquivo AND f.posicao = hc.posicao
"""
