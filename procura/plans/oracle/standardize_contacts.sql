-- uses _records
SELECT source_system, email, phone, email_clean, email_is_valid, phone_digits, phone_is_valid FROM keyed
