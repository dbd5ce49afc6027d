WITH winners AS ({{winning_requests}})
{{over_stored}}
