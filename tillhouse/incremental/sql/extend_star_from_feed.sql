SELECT * FROM star_integrity(staged => staged_before_messages)
