-- uses: judged_responses, ledger_rows
-- The first successful response for each document that its ledger lacks.
SELECT * FROM judged_responses
ANTI JOIN ledger_rows USING (entity, id)
QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY fetched_at, response_id) = 1
