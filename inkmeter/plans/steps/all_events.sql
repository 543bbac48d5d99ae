-- Every tracker event.
SELECT * FROM client_events
