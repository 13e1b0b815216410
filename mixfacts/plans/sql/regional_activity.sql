-- uses: harmonize_field_activity, harmonize_hcp_activity
-- uses: harmonize_tv, harmonize_digital, harmonize_consumer_mail
SELECT * FROM harmonize_hcp_activity
UNION ALL SELECT 'field_activity', * FROM harmonize_field_activity
UNION ALL SELECT 'tv_ratings', * FROM harmonize_tv
UNION ALL SELECT 'digital_media', * FROM harmonize_digital
UNION ALL SELECT 'consumer_mail', * FROM harmonize_consumer_mail
