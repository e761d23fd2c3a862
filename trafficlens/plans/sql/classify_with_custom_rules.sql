SELECT * FROM {classify_channel} c
