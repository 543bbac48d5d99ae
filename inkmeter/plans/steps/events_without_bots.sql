-- Events not from bots.
SELECT * FROM client_events WHERE NOT is_bot
