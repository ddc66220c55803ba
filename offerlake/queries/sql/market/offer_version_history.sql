-- The days on which an offer's content changed, each valid until the next such day.
WITH days AS (
    SELECT portal, offer_id, file_date,
           doc ->> CASE portal WHEN 'nofluff' THEN 'job_title' WHEN 'protocol' THEN 'offer_title' ELSE 'title' END AS title,
           doc ->> if(portal = 'protocol', 'offer_company', 'employer') AS employer,
           json_extract(doc, if(portal = 'joinit', 'salary_list', 'salary_info')) AS pay
    FROM {{delivered_records}}
    WHERE offer_id != ''
    QUALIFY row_number() OVER (PARTITION BY portal, offer_id, file_date ORDER BY file_name DESC, record_id DESC) = 1
), contents AS (
    SELECT *, if(json_type(pay) = 'ARRAY', [
        json_extract_string(entry, if(portal = 'protocol', '$.salary', '$')) FOR entry IN json_extract(pay, '$[*]')
    ], NULL) AS pay_texts
    FROM days
), edits AS (
    SELECT *, row_number() OVER offer AS day_number, count(*) OVER (PARTITION BY portal, offer_id) AS days
    FROM contents
    WINDOW offer AS (PARTITION BY portal, offer_id ORDER BY file_date)
    QUALIFY json_array(title, employer, pay_texts) IS DISTINCT FROM lag(json_array(title, employer, pay_texts)) OVER offer
)
SELECT portal, offer_id, (row_number() OVER offer)::INT AS version,
       file_date AS valid_from, lead(file_date) OVER offer AS valid_to,
       lead(day_number, 1, days + 1) OVER offer - day_number AS days_seen, title, employer, pay_texts
FROM edits
WINDOW offer AS (PARTITION BY portal, offer_id ORDER BY file_date)
