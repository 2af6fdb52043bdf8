-- Cleaning pipeline in DuckDB SQL over the ticket_exports and sla_targets
-- tables: scanned lines, distinct rows, typed rows with reasons, clean
-- tickets and rejected rows. Query files append their SELECT to these
-- common table expressions.
WITH scan AS (
    SELECT
        CASE WHEN ticket_id = '' OR ticket_id IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ticket_id END AS ticket_id,
        CASE WHEN created_at = '' OR created_at IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE created_at END AS created_at,
        CASE WHEN resolved_at = '' OR resolved_at IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE resolved_at END AS resolved_at,
        CASE WHEN updated_at = '' OR updated_at IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE updated_at END AS updated_at,
        CASE WHEN customer_id = '' OR customer_id IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN channel = '' OR channel IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE channel END AS channel,
        CASE WHEN priority = '' OR priority IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE priority END AS priority,
        CASE WHEN category = '' OR category IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE category END AS category,
        CASE WHEN assigned_team = '' OR assigned_team IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE assigned_team END AS assigned_team,
        CASE WHEN status = '' OR status IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status,
        CASE WHEN first_response_minutes = '' OR first_response_minutes IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE first_response_minutes END AS first_response_minutes,
        CASE WHEN csat_score = '' OR csat_score IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE csat_score END AS csat_score,
        CASE WHEN reopened_count = '' OR reopened_count IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE reopened_count END AS reopened_count,
        CASE WHEN source_system = '' OR source_system IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system,
        export_file, line_no, exported_at
    FROM ticket_exports
),
distinct_rows AS (
    SELECT * EXCLUDE (copy_no) FROM (
        SELECT ticket_id, created_at, resolved_at, updated_at, customer_id, channel, priority, category, assigned_team, status, first_response_minutes, csat_score, reopened_count, source_system, exported_at AS p_exp, export_file AS p_file, line_no AS p_line,
               to_json(struct_pack(ticket_id := ticket_id, created_at := created_at, resolved_at := resolved_at, updated_at := updated_at, customer_id := customer_id, channel := channel, priority := priority, category := category, assigned_team := assigned_team, status := status, first_response_minutes := first_response_minutes, csat_score := csat_score, reopened_count := reopened_count, source_system := source_system)) AS content_key,
               row_number() OVER (PARTITION BY ticket_id, created_at, resolved_at, updated_at, customer_id, channel, priority, category, assigned_team, status, first_response_minutes, csat_score, reopened_count, source_system ORDER BY exported_at, export_file, line_no) AS copy_no
        FROM scan
    ) WHERE copy_no = 1
),
typed AS (
    SELECT
        ticket_id,
        try_strptime(regexp_replace(created_at, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d', '%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S', '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S', '%d/%m/%Y %I:%M %p', '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m-%d-%Y', '%m-%d-%Y %H:%M', '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %I:%M %p', '%d %b %Y', '%d %b %Y %H:%M', '%d %b %Y %H:%M:%S']) AS created_at,
        try_strptime(regexp_replace(resolved_at, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d', '%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S', '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S', '%d/%m/%Y %I:%M %p', '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m-%d-%Y', '%m-%d-%Y %H:%M', '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %I:%M %p', '%d %b %Y', '%d %b %Y %H:%M', '%d %b %Y %H:%M:%S']) AS resolved_at,
        try_strptime(regexp_replace(updated_at, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d', '%Y/%m/%d %H:%M', '%Y/%m/%d %H:%M:%S', '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S', '%d/%m/%Y %I:%M %p', '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m-%d-%Y', '%m-%d-%Y %H:%M', '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %I:%M %p', '%d %b %Y', '%d %b %Y %H:%M', '%d %b %Y %H:%M:%S']) AS updated_at,
        customer_id,
        CASE WHEN array_to_string(list_transform(regexp_extract_all(regexp_replace(channel, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda w: upper(w[1]) || lower(w[2:])), '') = 'Api Monitoring' THEN 'API Monitoring' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(channel, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda w: upper(w[1]) || lower(w[2:])), '') END AS channel,
        array_to_string(list_transform(regexp_extract_all(regexp_replace(priority, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda w: upper(w[1]) || lower(w[2:])), '') AS priority,
        coalesce(CASE WHEN array_to_string(list_transform(regexp_extract_all(regexp_replace(category, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda w: upper(w[1]) || lower(w[2:])), '') = 'Api Error' THEN 'API Error' WHEN array_to_string(list_transform(regexp_extract_all(regexp_replace(category, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda w: upper(w[1]) || lower(w[2:])), '') = 'Oauth Issue' THEN 'OAuth Issue' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(category, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda w: upper(w[1]) || lower(w[2:])), '') END, 'Unknown') AS category,
        coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(assigned_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda w: upper(w[1]) || lower(w[2:])), ''), 'Unknown') AS assigned_team,
        array_to_string(list_transform(regexp_extract_all(regexp_replace(status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda w: upper(w[1]) || lower(w[2:])), '') AS status,
        CASE WHEN regexp_full_match(regexp_replace(first_response_minutes, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(first_response_minutes, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS first_response_minutes,
        CASE WHEN regexp_full_match(regexp_replace(csat_score, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(csat_score, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS csat_raw,
        CASE WHEN regexp_full_match(regexp_replace(reopened_count, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(reopened_count, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS reopened_count,
        CASE WHEN array_to_string(list_transform(regexp_extract_all(regexp_replace(source_system, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda w: upper(w[1]) || lower(w[2:])), '') = 'Crm' THEN 'CRM' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(source_system, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda w: upper(w[1]) || lower(w[2:])), '') END AS source_system,
        p_exp, p_file, p_line, content_key
    FROM distinct_rows
),
checked AS (
    SELECT t.* EXCLUDE (csat_raw),
        CASE WHEN csat_raw BETWEEN 1 AND 5 THEN csat_raw END AS csat_score,
        g.first_response_target_min, g.resolution_target_hours,
        concat_ws('',
            CASE WHEN t.ticket_id IS NULL THEN 'missing_ticket_id;' END,
            CASE WHEN t.created_at IS NULL THEN 'invalid_created_at;' END,
            CASE WHEN g.priority IS NULL THEN 'invalid_priority;' END,
            CASE WHEN t.status IS NULL OR t.status NOT IN ('Resolved', 'Open', 'Pending') THEN 'invalid_status;' END,
            CASE WHEN t.first_response_minutes IS NULL OR t.first_response_minutes <= 0 THEN 'invalid_first_response;' END,
            CASE WHEN (t.status IS NULL OR t.status = 'Resolved') AND t.resolved_at IS NULL THEN 'missing_resolved_at;' END,
            CASE WHEN (t.status IS NULL OR t.status = 'Resolved') AND t.resolved_at < t.created_at THEN 'resolved_before_created;' END
        ) AS rejection_reason
    FROM typed t LEFT JOIN sla_targets g ON t.priority = g.priority
),
rejected_tickets AS (
    SELECT ticket_id, created_at, resolved_at, updated_at, customer_id, channel, priority, category,
           assigned_team, status, first_response_minutes, csat_score, reopened_count, source_system,
           rejection_reason
    FROM checked WHERE rejection_reason <> ''
),
latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticket_id
            ORDER BY updated_at DESC NULLS FIRST, p_exp DESC, p_file DESC, p_line DESC) AS version_rank
        FROM checked WHERE rejection_reason = ''
    ) WHERE version_rank = 1
),
measured AS (
    SELECT *, (date_diff('microsecond', created_at, resolved_at) / 1e6) / 3600.0 AS resolution_hours
    FROM latest
),
flagged AS (
    SELECT *,
        CAST(first_response_minutes <= first_response_target_min AS INTEGER) AS first_response_sla_met,
        CASE WHEN status = 'Resolved' THEN CAST(resolution_hours <= resolution_target_hours AS INTEGER) END AS resolution_sla_met
    FROM measured
),
clean_tickets AS (
    SELECT ticket_id, created_at, resolved_at, updated_at, customer_id, channel, priority, category,
        assigned_team, status, first_response_minutes, csat_score, reopened_count, source_system,
        first_response_target_min, resolution_target_hours, resolution_hours,
        first_response_sla_met, resolution_sla_met,
        CASE WHEN status = 'Resolved' THEN CAST(first_response_sla_met = 1 AND resolution_sla_met = 1 AS INTEGER) END AS overall_sla_met,
        CAST(coalesce(reopened_count, 0) > 0 AS INTEGER) AS is_reopened,
        strftime(created_at, '%Y-%m-%d') AS created_date,
        strftime(created_at, '%Y-%m') AS created_month,
        strftime(date_trunc('week', created_at), '%Y-%m-%d') || '/' || strftime(date_trunc('week', created_at) + INTERVAL 6 DAY, '%Y-%m-%d') AS created_week
    FROM flagged
),
report_tickets AS (
    SELECT * REPLACE (
        CASE WHEN priority = '' OR priority IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE priority END AS priority,
        CASE WHEN category = '' OR category IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE category END AS category,
        CASE WHEN assigned_team = '' OR assigned_team IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE assigned_team END AS assigned_team,
        CASE WHEN status = '' OR status IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status,
        CASE WHEN channel = '' OR channel IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE channel END AS channel,
        CASE WHEN source_system = '' OR source_system IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_system END AS source_system
    )
    FROM clean_tickets
)
