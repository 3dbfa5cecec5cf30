-- Staged rows and messages, with ids that put every staged row before every message.
SELECT * REPLACE ({sent: message_id IS NOT NULL, id: id} AS id) FROM staged_and_messages
