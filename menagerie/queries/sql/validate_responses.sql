-- uses: judged_responses
SELECT response_id, entity, verdict FROM judged_responses
