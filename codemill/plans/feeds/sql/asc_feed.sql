SELECT * FROM stamped_addenda
