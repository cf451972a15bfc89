-- Outbox staging after runs reaching the end of the outbox: the outbox itself.
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
