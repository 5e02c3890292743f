SELECT * FROM refined_labs
