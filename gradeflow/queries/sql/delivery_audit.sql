WITH verdicts AS (
    WITH feed_payloads AS (SELECT arrival_no AS payload_id, id_aluno, body FROM feed_arrivals)
    SELECT payload_id AS arrival_no, verdict FROM ({{payload_lists}})
),
judged AS (FROM feed_arrivals JOIN verdicts USING (arrival_no)),
counted AS (
    FROM judged WHERE verdict = 'ok'
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY payload_id)
)
SELECT
    judged.arrival_no, payload_id, judged.id_aluno,
    CASE
        WHEN judged.verdict <> 'ok' THEN judged.verdict
        WHEN judged.arrival_no = counted.arrival_no THEN 'counted'
        WHEN judged.id_aluno = counted.id_aluno AND judged.body = counted.body THEN 'repeat'
        ELSE 'conflicting'
    END AS outcome,
    counted.arrival_no AS counted_arrival_no
FROM judged LEFT JOIN counted USING (payload_id)
