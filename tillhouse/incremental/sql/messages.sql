SELECT *, make_timestamp(epoch_us(sent_at)) AS sent_utc, (sent_utc::DATE - day)::INTEGER AS days_late
FROM readings(staged => distinct_messages)
