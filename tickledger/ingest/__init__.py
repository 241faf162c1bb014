"""Parse Kafka messages, CDC envelopes and quote downloads into rows, and encode rows as messages."""
