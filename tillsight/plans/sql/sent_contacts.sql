SELECT DISTINCT * FROM campaign_contacts WHERE customer_id IS NOT NULL AND sent_at IS NOT NULL
