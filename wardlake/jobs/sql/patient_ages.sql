SELECT * FROM aged_master
