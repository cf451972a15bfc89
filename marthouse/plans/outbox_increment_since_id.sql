-- Outbox events after the initial id cursor (-1): the whole outbox.
SELECT id, event_ts, event_type, event_value FROM bonus_outbox WHERE id > -1
