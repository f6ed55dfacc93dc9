-- uses _records
SELECT source_system, address, city, state, country, address_clean, city_clean, state_clean, country_clean FROM keyed
