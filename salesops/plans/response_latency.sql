SELECT id,
       CAST(date_diff('day', CAST(created_date AS DATE), first_outbound_contact_attempt_date) AS BIGINT) AS Days_until_attempt,
       CAST(date_diff('day', CAST(created_date AS DATE), first_contact_date) AS BIGINT) AS Days_until_contact
FROM leads
