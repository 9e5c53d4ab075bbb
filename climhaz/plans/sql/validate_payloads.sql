-- Status, first failing reason and deliveries per payload id.
WITH @include(accepted)@
SELECT payload_id, any_value(cell_id) AS cell_id,
       CASE WHEN count(reason) = 0 THEN 'accepted' ELSE 'rejected' END AS status,
       any_value(reason) AS reason, count(*) AS deliveries
FROM reasons GROUP BY payload_id
