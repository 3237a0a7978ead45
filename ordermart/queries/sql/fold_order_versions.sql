-- with: order_folds
SELECT * EXCLUDE (moment) FROM order_folds WHERE moment = 'now'
