SELECT
    payload_id,
    if(list_contains(list(outcome), 'conflicting'), 'disputed', 'lost') AS reason,
    count(*) AS deliveries,
    max(arrival_no) AS last_arrival_no
FROM ({{delivery_audit}})
GROUP BY payload_id
HAVING list_contains(list(outcome), 'conflicting') OR list(DISTINCT outcome) = ['malformed']
