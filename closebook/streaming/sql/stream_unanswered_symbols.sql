SELECT DISTINCT payload_id, symbol, run_date, index_name, fetched_at AS listed_at
FROM $member_entries AS listing
WHERE NOT EXISTS (
    FROM price_payloads AS answer
    WHERE answer.run_date = listing.run_date AND answer.requested_symbol = listing.symbol
        AND answer.http_status = 200
        AND answer.fetched_at BETWEEN listing.fetched_at AND listing.fetched_at + INTERVAL 1 HOUR
)
