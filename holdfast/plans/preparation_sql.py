"""DuckDB reference queries used to test the `preparation` plans."""


def eligible_sql(
    transactions: str = "consolidated_transactions", status: str = "merchant_status"
) -> str:
    """Return SQL that selects eligible transactions joined with their merchant's status columns."""
    return f"""
    SELECT t.*, s.merchant_name, s.churn_status, s.churned_date
    FROM {transactions} t
    JOIN (
        SELECT * FROM (SELECT DISTINCT merchant_id, merchant_name, churn_status, churned_date FROM {status})
        QUALIFY count(*) OVER (PARTITION BY merchant_id) = 1
    ) s ON t.lctn_id = s.merchant_id
    WHERE s.churn_status IS NOT NULL AND (s.churned_date IS NULL OR t.tran_dt <= s.churned_date::TIMESTAMP)"""


def days_between_sql(start: str, end: str) -> str:
    """Return a SQL expression for the number of full 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


_DEDUPLICATED_MERCHANTS = """
    SELECT merchant_id AS lctn_id, count(*) AS versions,
           any_value(churn_status) AS churn_status, any_value(churned_date) AS churned_date
    FROM (SELECT DISTINCT * FROM merchant_status WHERE merchant_id IS NOT NULL)
    GROUP BY merchant_id"""

TRANSACTIONS_WITH_STATUS = """
SELECT lctn_id, tran_dt, tran_am, merchant_name, churn_status, churned_date
FROM consolidated_transactions LEFT JOIN merchant_status ON lctn_id = merchant_id"""

STATUS_VERDICTS = """
WITH distinct_rows AS (SELECT *, count(*) AS copies FROM merchant_status GROUP BY ALL),
judged AS (
    SELECT *,
        CASE WHEN merchant_id IS NULL THEN 'no_id'
             WHEN count(*) OVER (PARTITION BY merchant_id) > 1 THEN 'conflict'
             WHEN churn_status IS NULL THEN 'no_status'
             WHEN churn_status NOT IN ('active', 'churn') THEN 'other_status'
             WHEN churn_status = 'active' AND churned_date IS NOT NULL THEN 'active_with_date'
             WHEN churn_status = 'churn' AND churned_date IS NULL THEN 'churn_without_date'
             ELSE 'ok' END AS verdict
    FROM distinct_rows)
SELECT *, verdict NOT IN ('no_id', 'conflict', 'no_status') AS usable FROM judged"""

ELIGIBLE_TRANSACTIONS = (
    f"SELECT lctn_id, tran_dt, tran_am, churn_status FROM ({eligible_sql()})"
)

TRANSACTION_AUDIT = f"""
WITH judged AS (
    SELECT t.*, 1 AS one,
        CASE WHEN t.lctn_id IS NULL THEN 'no_id'
             WHEN versions IS NULL THEN 'unlisted'
             WHEN versions > 1 THEN 'conflict'
             WHEN tran_dt IS NULL AND churned_date IS NOT NULL THEN 'undated'
             WHEN tran_dt > churned_date::TIMESTAMP THEN 'after_churn'
             WHEN churn_status IS NULL THEN 'no_status'
             ELSE 'eligible' END AS outcome
    FROM consolidated_transactions t LEFT JOIN ({_DEDUPLICATED_MERCHANTS}) s ON t.lctn_id = s.lctn_id)
SELECT outcome, count(one) AS transactions, count(DISTINCT lctn_id) AS merchants,
       count(one) - count(tran_am) AS null_amounts, coalesce(sum(tran_am), 0)::DOUBLE AS amount,
       max(tran_dt) AS last_tx
FROM unnest(['no_id', 'unlisted', 'conflict', 'undated', 'after_churn', 'no_status', 'eligible']) o(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome"""

UNSCORED_MERCHANTS = f"""
SELECT lctn_id,
    CASE WHEN versions IS NULL THEN 'unlisted'
         WHEN versions > 1 THEN 'conflict'
         WHEN churn_status IS NULL THEN 'no_status'
         WHEN size IS NULL THEN 'no_transactions'
         ELSE 'all_cut_off' END AS reason,
    coalesce(size, 0) AS transactions
FROM (SELECT lctn_id, count(*) AS size FROM consolidated_transactions WHERE lctn_id IS NOT NULL GROUP BY 1)
FULL JOIN ({_DEDUPLICATED_MERCHANTS}) USING (lctn_id)
WHERE lctn_id NOT IN (SELECT lctn_id FROM ({eligible_sql()}))"""

POST_CHURN_ACTIVITY = f"""
SELECT lctn_id, churn_status, churned_date, count(*) AS transactions,
       coalesce(sum(tran_am), 0)::DOUBLE AS amount, max(tran_dt) AS last_tx,
       {days_between_sql("churned_date::TIMESTAMP", "max(tran_dt)")} AS days_after
FROM consolidated_transactions JOIN ({_DEDUPLICATED_MERCHANTS}) USING (lctn_id)
WHERE versions = 1 AND tran_dt > churned_date::TIMESTAMP
GROUP BY lctn_id, churn_status, churned_date"""

PARSED_DUMP_LINES = r"""
WITH split AS (
    SELECT line_id, file_name, string_split(raw_line, ',') AS fields,
           trim(fields[1], ' ') AS id, trim(fields[2], ' ') AS dt, trim(fields[3], ' ') AS am
    FROM transaction_dump
    WHERE trim(raw_line, ' ') != '' AND raw_line != 'LCTN_ID,TRAN_DT,TRAN_AM'),
judged AS (
    SELECT *,
        CASE WHEN len(fields) != 3 THEN 'field_count'
             WHEN NOT regexp_full_match(id, '\d{0,18}') THEN 'lctn_id'
             WHEN dt != '' AND NOT (
                 regexp_full_match(dt, '\d{4}-\d\d-\d\d( \d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                 AND dt[1:4] != '0000' AND dt[12:13] < '24' AND try_cast(dt AS TIMESTAMP) IS NOT NULL
             ) THEN 'tran_dt'
             WHEN NOT regexp_full_match(am, '|NaN|-?\d{1,16}(\.\d\d?)?') THEN 'tran_am'
             ELSE 'ok' END AS verdict
    FROM split)
SELECT line_id, file_name, verdict,
       if(verdict = 'ok', try_cast(id AS BIGINT), NULL) AS lctn_id,
       if(verdict = 'ok', try_cast(dt AS TIMESTAMP), NULL) AS tran_dt,
       if(verdict = 'ok', try_cast(am AS DECIMAL(18, 2)), NULL) AS tran_am
FROM judged"""


def merged_status_sql(condition: str = "true") -> str:
    """Return SQL for the status table after applying the updates that match `condition`."""
    return f"""
    WITH winners AS (
        SELECT * FROM status_updates
        WHERE merchant_id IS NOT NULL AND change_kind IN ('upsert', 'delete') AND {condition}
        QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY changed_at DESC, update_id DESC) = 1)
    SELECT merchant_id, merchant_name, churn_status, churned_date, update_id
    FROM winners WHERE change_kind = 'upsert'
    UNION ALL
    SELECT DISTINCT merchant_id, merchant_name, churn_status, churned_date, NULL
    FROM merchant_status ANTI JOIN winners USING (merchant_id)
    WHERE merchant_id IS NOT NULL"""


MERGED_STATUS = merged_status_sql()
