WITH checked AS (
    SELECT unnest(['credit_score', 'gender', 'balance', 'estimated_salary', 'credit_card',
        'active_member', 'churn', 'predicted_value', 'prediction_confidence', 'ftp_rate']) AS column_name,
        unnest(range(10)) AS place
), cells AS (
    SELECT customer_id, unnest(range(10)) AS place,
        unnest([credit_score, length(gender), balance, estimated_salary, credit_card, active_member,
            churn, predicted_value, prediction_confidence, ftp_rate]) AS number,
        unnest([credit_score BETWEEN 350 AND 850, gender IN ('Male', 'Female'), balance >= 0,
            estimated_salary >= 0, credit_card IN (0, 1), active_member IN (0, 1), churn IN (0, 1),
            predicted_value IN (0, 1), prediction_confidence BETWEEN 0 AND 1,
            ftp_rate BETWEEN 0.2 AND 0.3]) AS allowed
    FROM churn_predictions
)
SELECT column_name, count(customer_id) AS row_count,
    count(customer_id) FILTER (number IS NULL OR NOT isfinite(number)) AS missing,
    count(customer_id) FILTER (isfinite(number) AND NOT allowed) AS out_of_domain,
    min(customer_id) FILTER (number IS NULL OR NOT isfinite(number) OR NOT allowed) AS first_customer_id
FROM checked LEFT JOIN cells USING (place) GROUP BY column_name
