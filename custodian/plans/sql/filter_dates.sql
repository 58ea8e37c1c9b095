-- Capped audit rows dated 2026-12-29 to 2026-12-31.
-- requires: audit_trail
SELECT * FROM audit_trail WHERE event_date BETWEEN DATE '2026-12-29' AND DATE '2026-12-31'
