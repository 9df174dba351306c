SELECT hcpc, descriptor FROM raw_descriptors
