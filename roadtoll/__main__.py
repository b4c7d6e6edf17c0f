from roadtoll.cli import main

main()
