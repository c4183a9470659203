SELECT sample_id FROM specimens WHERE cancer_type = 'VLX'
